"""Batch and streaming analytics over taxi trip records, written as PySpark DataFrame code."""

__version__ = "0.1.0"
