"""Data quality reports on validation outcomes, join coverage and late-arriving trips."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, floor, lit

from cabledger.functions.clock import date_of
from cabledger.functions.stats import percent
from cabledger.operators.frames import union_by_name, union_years
from cabledger.operators.trips import filter_by_pickup_time
from cabledger.operators.validation import (
    VALID,
    Rules,
    billing_rules,
    geometry_rules,
    first_failed_rule,
)
from cabledger.operators.zones import summarise_join_coverage, count_trips_by
from cabledger.session import run_concurrently
from cabledger.sources.layouts import COORD, PICKUP, ZONE, Layout
from cabledger.sources.lookup import read_lookup_csv
from cabledger.sources.tables import read_late_trips, read_trips, write_with_quarantine
from cabledger.sources.workspace import Outputs


def write_by_validation_outcome(trips: DataFrame, rules: Rules, path: str) -> DataFrame:
    """Write each trip with its validation ``outcome``, quarantining the invalid ones."""
    return write_with_quarantine(
        trips.withColumn("outcome", first_failed_rule(rules)),
        col("outcome") == VALID,
        path,
    )


def compute_arrival_delays(late_trips: DataFrame, year: int) -> DataFrame:
    """Count late rows for ``year`` by whole weeks from pickup date to arrival, with weekly and cumulative percentages."""
    weeks_late = floor(datediff(date_of("received_at"), date_of(PICKUP)) / 7).cast(
        "int"
    )
    counts = (
        filter_by_pickup_time(late_trips, year)
        .groupBy(weeks_late.alias("weeks_late"))
        .agg(count("*").alias("row_count"))
    )
    # Unpartitioned windows are safe here: there is one row per week, regardless of the number of late trips.
    week_window = Window.orderBy("weeks_late")
    running_total = F.sum("row_count").over(week_window)
    total = F.sum("row_count").over(
        week_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return counts.withColumns(
        {
            "share_pct": percent("row_count", total),
            "arrived_pct": percent(running_total, total),
        }
    )


def trip_validation_funnel(
    spark: SparkSession, input_base: str, output_base: str | None = None
) -> DataFrame:
    """Write each year's valid and rejected trips separately, and count the rows per validation outcome."""
    outputs = Outputs.under(spark, output_base)

    def validate_year(layout: Layout, rules: Rules) -> tuple[int, DataFrame]:
        path = outputs.screened(layout.table)
        return layout.year, write_by_validation_outcome(
            read_trips(spark, input_base, layout), rules, path
        )

    results = run_concurrently(
        spark,
        partial(validate_year, COORD, geometry_rules()),
        partial(validate_year, ZONE, billing_rules()),
    )
    counts = (
        union_years(dict(results))
        .groupBy("data_year", "outcome")
        .agg(count("*").alias("row_count"))
    )
    year_total = F.sum("row_count").over(Window.partitionBy("data_year"))
    return counts.withColumn("share_pct", percent("row_count", year_total))


def text_key_joinability(spark: SparkSession, input_base: str) -> DataFrame:
    """Report the join coverage of pickup and dropoff zone IDs against the raw lookup CSV."""
    trips = read_trips(spark, input_base, ZONE)
    lookup = read_lookup_csv(spark, input_base)
    return union_by_name(
        summarise_join_coverage(
            count_trips_by(trips, join_key), lookup, join_key
        ).select(lit(trip_end).alias("trip_end"), "*")
        for trip_end, join_key in (
            ("pickup", "pulocationid"),
            ("dropoff", "dolocationid"),
        )
    )


def delivery_delay_profile(spark: SparkSession, input_base: str) -> DataFrame:
    """Report the arrival delay in weeks of late 2024 trip versions, to determine when a month can be closed."""
    return compute_arrival_delays(read_late_trips(spark, input_base), ZONE.year)
