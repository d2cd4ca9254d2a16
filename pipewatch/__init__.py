"""Spark jobs for monitoring scheduled workflows (DAGs) and catalog tables."""

__version__ = "0.1.0"
