"""Every job with a reference SQL query returns the same rows as that query in DuckDB."""

import pytest

from cabledger.catalog import JOBS
from cabledger.crosscheck import load_crosscheck_sql, has_crosscheck
from tests.compare import assert_same_rows, query_duckdb

JOBS_WITH_TRIP_JOINS = [
    "ingest_coord_csv",
    "csv_quarantine",
    "late_trip_upsert",
    "hourly_load_merge",
    "route_fare_outliers",
    "weekly_speed_profile",
    "speed_outlier_clipping",
]


@pytest.mark.parametrize("name", [name for name in JOBS if has_crosscheck(name)])
def test_job_matches_reference_sql(spark, name, any_base):
    assert_same_rows(
        JOBS[name](spark, any_base), query_duckdb(load_crosscheck_sql(name), any_base)
    )


@pytest.mark.parametrize("name", JOBS_WITH_TRIP_JOINS)
def test_job_matches_reference_sql_with_broadcast_disabled(
    spark, name, rough_base, no_broadcast
):
    assert_same_rows(
        JOBS[name](spark, rough_base),
        query_duckdb(load_crosscheck_sql(name), rough_base),
    )
