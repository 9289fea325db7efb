"""Test that results stay correct when tasks fail mid-execution and Spark retries them."""

from pyspark import TaskContext

from cabledger.crosscheck import load_crosscheck_sql
from cabledger.operators.clipping import sigma_clip
from cabledger.operators.trips import filter_valid_trips
from cabledger.operators.upsert import upsert_trips, with_null_received_at
from cabledger.plans.loading.corrections import open_trip_table
from cabledger.sources.layouts import ZONE
from cabledger.sources.tables import read_late_trips, read_trips
from tests.compare import assert_same_rows, query_duckdb


def fail_first_task_attempt(df):
    """Return the same rows, making each task fail on its first attempt after emitting all of its batches."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError("lost for the test")

    return df.repartition(3).mapInArrow(yield_then_fail_once, df.schema)


def test_table_create_writes_each_row_exactly_once_on_retry(spark, rough_base, outputs):
    trips_df = with_null_received_at(read_trips(spark, rough_base, ZONE))
    table = open_trip_table(spark, outputs.revisable("trips"))
    table.create(fail_first_task_attempt(trips_df))
    assert_same_rows(table.read(), trips_df)


def test_salted_upsert_does_not_drop_or_duplicate_rows_on_retry(
    spark, rough_base, no_broadcast
):
    existing_df = with_null_received_at(read_trips(spark, rough_base, ZONE))
    late_df = read_late_trips(spark, rough_base)
    merged_df = upsert_trips(
        fail_first_task_attempt(existing_df), fail_first_task_attempt(late_df)
    )
    assert_same_rows(
        merged_df, query_duckdb(load_crosscheck_sql("late_trip_upsert"), rough_base)
    )


def test_sigma_clip_iterations_read_all_cached_rows_on_retry(spark, rough_base):
    speeds_df = filter_valid_trips(read_trips(spark, rough_base, ZONE)).select(
        "pulocationid", "speed_kmh"
    )
    retried_df, expected_df = (
        sigma_clip(df, ["pulocationid"], "speed_kmh")
        for df in (fail_first_task_attempt(speeds_df), speeds_df)
    )
    assert_same_rows(retried_df, expected_df)
