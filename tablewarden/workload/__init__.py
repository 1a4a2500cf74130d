"""Workload analysis of server sessions, based on the log of statement, stage and wait events."""
