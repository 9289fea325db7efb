"""Jobs that record run metrics and inventory output files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, substring_index

from cabledger.functions.clock import day_of_month
from cabledger.operators.validation import VALID, billing_rules, first_failed_rule
from cabledger.settings import DEFAULT_RUN_TAG, DEFAULT_WINDOW_NUMBER
from cabledger.sources.inventory import build_folder_inventory
from cabledger.sources.layouts import PICKUP, ZONE
from cabledger.sources.run_records import RunLog, Stopwatch
from cabledger.sources.tables import read_trips, write_parquet
from cabledger.sources.workspace import Outputs


def output_inventory(
    spark: SparkSession, input_base: str, output_base: str | None = None
) -> DataFrame:
    """Write the 2024 trips partitioned by day of month, and return row, file and byte counts per partition."""
    path = Outputs.under(spark, output_base).table("zone_trips_by_day")
    trips = read_trips(spark, input_base, ZONE).withColumn(
        "pickup_day", day_of_month(PICKUP)
    )
    write_parquet(trips, path, partition_by=["pickup_day"], compact=True)
    pickup_day = substring_index("subfolder", "=", -1).try_cast("int")
    return (
        build_folder_inventory(spark, path)
        .select(pickup_day.alias("pickup_day"), "*")
        .drop("subfolder")
    )


def run_metrics_record(
    spark: SparkSession,
    input_base: str,
    output_base: str | None = None,
    window_number: int = DEFAULT_WINDOW_NUMBER,
    run_tag: str = DEFAULT_RUN_TAG,
) -> DataFrame:
    """Validate the 2024 trips, and record the run's ID, parameters, duration and row counts as JSON."""
    stopwatch = Stopwatch()
    counts = read_trips(spark, input_base, ZONE).agg(
        count("*").alias("input_rows"),
        count_if(first_failed_rule(billing_rules()) == VALID).alias("valid_rows"),
    )
    metrics = counts.first().asDict()
    run_log = RunLog(spark, Outputs.under(spark, output_base), window_number, run_tag)
    return run_log.record("validate_trips", stopwatch.seconds, **metrics)
