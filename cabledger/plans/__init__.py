"""Batch jobs, grouped by subject area.

Each module contains DataFrame-to-DataFrame transformations, and jobs that take ``(spark, input_base)``,
read their tables from that directory and apply the transformations. A ``.sql`` file named after a
job holds the equivalent DuckDB query; the tests check that both produce the same result.
"""
