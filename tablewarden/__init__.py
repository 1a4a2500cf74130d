"""Spark jobs that extract data from relational databases and monitor the source servers."""

__version__ = "0.1.0"
