"""Speed and travel time statistics that are robust to outliers from meter errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cabledger.operators.clipping import sigma_clip
from cabledger.operators.quantiles import (
    MEDIAN,
    P10,
    P90,
    exact_quantiles,
    quantile_at,
    with_ranks,
)
from cabledger.operators.trips import (
    measurable_trips,
    filter_routed_trips,
    filter_valid_trips,
)
from cabledger.sources.layouts import COORD, ROUTE_KEYS, ZONE
from cabledger.sources.tables import read_trips


def compute_speed_by_hour_of_week(measurable_trips: DataFrame) -> DataFrame:
    """Compute trip count, congestion share and exact speed percentiles per weekday and hour."""
    group_keys = ["weekday", "pickup_hour"]
    quantiles = {"p10_speed_kmh": P10, "median_speed_kmh": MEDIAN, "p90_speed_kmh": P90}
    speed_stats = exact_quantiles(
        measurable_trips,
        group_keys,
        "speed_kmh",
        quantiles,
        sums=["congestion_candidate"],
    )
    return speed_stats.selectExpr(
        *group_keys,
        "group_rows AS trips",
        "congestion_candidate / group_rows AS congestion_share",
        *quantiles,
    )


def compute_duration_by_route(routed_trips: DataFrame) -> DataFrame:
    """Compute trip count and the median and 90th percentile duration in minutes, per route and time band."""
    group_keys = [*ROUTE_KEYS, "time_band"]
    duration_histogram = routed_trips.groupBy(*group_keys, "duration_seconds").agg(
        count("*").alias("rows")
    )
    return (
        with_ranks(duration_histogram, group_keys, "duration_seconds")
        .groupBy(*group_keys)
        .agg(
            F.sum("rows").alias("trips"),
            (quantile_at("duration_seconds", MEDIAN) / 60).alias(
                "median_duration_minutes"
            ),
            (quantile_at("duration_seconds", P90) / 60).alias("p90_duration_minutes"),
        )
    )


def weekly_speed_profile(spark: SparkSession, input_base: str) -> DataFrame:
    """Report exact speed percentiles and congestion share for each hour of the week."""
    return compute_speed_by_hour_of_week(
        measurable_trips(read_trips(spark, input_base, COORD))
    )


def route_duration_quantiles(spark: SparkSession, input_base: str) -> DataFrame:
    """Report the median and 90th percentile travel time per route and time band."""
    return compute_duration_by_route(
        filter_routed_trips(read_trips(spark, input_base, ZONE))
    )


def speed_outlier_clipping(spark: SparkSession, input_base: str) -> DataFrame:
    """Report mean speed per pickup zone, before and after five iterations of three-sigma clipping."""
    zone_stats = sigma_clip(
        filter_valid_trips(read_trips(spark, input_base, ZONE)),
        ["pulocationid"],
        "speed_kmh",
    )
    return zone_stats.toDF(
        "pulocationid",
        "trips",
        "kept_trips",
        "raw_mean_kmh",
        "clipped_mean_kmh",
        "max_kept_kmh",
    )
