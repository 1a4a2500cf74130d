"""Execution planning utilities: checkpoints, size checks and concurrent jobs."""
