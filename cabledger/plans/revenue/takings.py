"""Daily revenue, tip metrics, and correlations between distance, fare and tip."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    desc,
    grouping,
    unix_date,
    zeroifnull,
)

from cabledger.functions.stats import pearson, percent
from cabledger.operators.frames import union_by_name, union_years
from cabledger.operators.profiling import correlations
from cabledger.operators.ranking import top_rows
from cabledger.operators.trips import (
    filter_paid_trips,
    filter_by_pickup_time,
    filter_valid_trips,
)
from cabledger.operators.zones import count_trips_by
from cabledger.sources.layouts import ROUTE_KEYS, ZONE
from cabledger.sources.tables import create_small_df, read_trips, read_years

_CORRELATION_PAIRS = {
    "corr_distance_fare": ("trip_distance", "fare_amount"),
    "corr_distance_tip": ("trip_distance", "tip_amount"),
    "corr_fare_tip": ("fare_amount", "tip_amount"),
}


def compute_revenue_trend(trips: DataFrame, year: int) -> DataFrame:
    """Compute daily revenue per zone with a seven-day moving average, running total and week-over-week ratio.

    The window frames span calendar days rather than rows, so a day without trips counts as zero revenue.
    """
    valid_trips = filter_valid_trips(
        filter_by_pickup_time(trips, year).filter("pulocationid IS NOT NULL")
    )
    daily_revenue = valid_trips.groupBy("pulocationid", "pickup_date").agg(
        count("*").alias("trips"), F.sum("total_amount").alias("revenue")
    )
    zone_window = Window.partitionBy("pulocationid").orderBy("day_no")
    revenue_sum = F.sum("revenue")
    trend_columns = {
        "revenue_7d_mean": revenue_sum.over(zone_window.rangeBetween(-6, 0)) / 7,
        "revenue_to_date": revenue_sum.over(
            zone_window.rangeBetween(Window.unboundedPreceding, 0)
        ),
        "week_ratio": col("revenue")
        / revenue_sum.over(zone_window.rangeBetween(-7, -7)),
    }
    return (
        daily_revenue.withColumn("day_no", unix_date("pickup_date"))
        .withColumns(trend_columns)
        .drop("day_no")
    )


def tipping(trips: DataFrame) -> DataFrame:
    """Compute tip frequency and size for paid trips, per vendor and payment type."""
    return (
        filter_paid_trips(trips)
        .filter("tip_amount >= 0")
        .groupBy("vendorid", "payment_type")
        .agg(
            count("*").alias("trips"),
            (count_if(col("tip_amount") > 0) / count("*")).alias("tipped_share"),
            avg("tip_amount").alias("avg_tip_amount"),
            percent(F.sum("tip_amount"), F.sum("fare_amount")).alias("tip_pct"),
        )
    )


def get_top_routes(trips: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` zone ID pairs by trip count, treating null as its own ID."""
    return top_rows(
        count_trips_by(trips, *ROUTE_KEYS),
        [desc("trips"), *map(asc_nulls_last, ROUTE_KEYS)],
        k,
    )


def compute_route_and_tip_metrics(trips_by_year: Mapping[int, DataFrame]) -> DataFrame:
    """Compute the top routes for the zone layout, plus each year's mean tip per vendor and correlations.

    All rows are used, including refunds. The correlations treat nulls as 0.
    """
    zone_trips_by_year = {ZONE.year: trips_by_year[ZONE.year]}
    metrics = union_by_name(
        [
            union_years(zone_trips_by_year, _compute_route_metrics),
            union_years(trips_by_year, _compute_tip_metrics),
        ]
    )
    report = metrics.select(
        "data_year", "metric", *ROUTE_KEYS, "vendorid", "metric_value"
    )
    return report.coalesce(1).orderBy(
        "data_year", "metric", "vendorid", desc("metric_value"), *ROUTE_KEYS
    )


def _compute_route_metrics(trips: DataFrame) -> DataFrame:
    return get_top_routes(trips).selectExpr(
        "'top_route' AS metric", *ROUTE_KEYS, "double(trips) AS metric_value"
    )


def _compute_tip_metrics(trips: DataFrame) -> DataFrame:
    """Compute mean tips (vendor rows) and correlations (grand total row) in a single rollup."""
    vendor_rollup = trips.rollup("vendorid").agg(
        (grouping("vendorid") == 1).alias("is_total"),
        avg("tip_amount").alias("avg_tip"),
        *(
            pearson(zeroifnull(x), zeroifnull(y)).alias(metric)
            for metric, (x, y) in _CORRELATION_PAIRS.items()
        ),
    )
    unpivoted = vendor_rollup.unpivot(
        ["vendorid", "is_total"], None, "metric", "metric_value"
    )
    metrics = unpivoted.filter(col("is_total") != (col("metric") == "avg_tip"))
    # A rollup over empty input has no grand total row, so add placeholders to always emit the correlations.
    placeholders = create_small_df(
        trips.sparkSession, zip(_CORRELATION_PAIRS), "metric string"
    )
    return (
        union_by_name([metrics, placeholders])
        .groupBy("metric", "vendorid")
        .agg(F.max("metric_value").alias("metric_value"))
    )


def daily_revenue_trend(spark: SparkSession, input_base: str) -> DataFrame:
    """Report 2024 daily revenue per pickup zone, with a seven-day moving average and a running total."""
    return compute_revenue_trend(read_trips(spark, input_base, ZONE), ZONE.year)


def tip_rates(spark: SparkSession, input_base: str) -> DataFrame:
    """Report tip rates by year, vendor and payment type, since unrecorded cash tips bias an overall mean."""
    return union_years(read_years(spark, input_base), tipping)


def route_tip_correlation_report(
    spark: SparkSession, input_base: str, prepared: bool = False
) -> DataFrame:
    """Report the top routes, the mean tip per vendor, and correlations between distance, fare and tip."""
    return compute_route_and_tip_metrics(read_years(spark, input_base, prepared))


def pairwise_correlations(spark: SparkSession, input_base: str) -> DataFrame:
    """Report pairwise correlations between distance, fare and tip per year, ignoring missing values."""
    return union_years(
        read_years(spark, input_base),
        lambda trips: correlations(trips, list(_CORRELATION_PAIRS.values())),
    )
