"""Summary tables maintained by streaming aggregations over trips.

Each stream's state holds additive totals per time bucket, so even a very late trip only updates
its own bucket, and the state does not grow with the number of trips.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, desc, explode, expr, window

from cabledger.functions.clock import month_start
from cabledger.operators.ranking import top_rows_per_group
from cabledger.operators.trips import (
    measurable_trips,
    overall_speed_kmh,
    filter_valid_trips,
)
from cabledger.operators.zones import count_trips_by, zone_labels
from cabledger.plans.demand.hourly import (
    HOUR_KEYS,
    compute_hourly_metrics,
    aggregate_hourly_totals,
)
from cabledger.sources.layouts import COORD, PICKUP, ZONE
from cabledger.sources.lookup import read_lookup
from cabledger.sources.workspace import Outputs
from cabledger.streaming.runner import (
    AVAILABLE_NOW,
    StreamingTable,
    Pace,
    start_summary_stream,
    stream_trips,
)


def start_hourly_load(
    trips_df: DataFrame, outputs: Outputs, pace: Pace = AVAILABLE_NOW
) -> StreamingTable:
    """Maintain trip count, distinct pickup zone count, average duration and revenue per date and hour."""
    return start_summary_stream(
        aggregate_hourly_totals(filter_valid_trips(trips_df)),
        _finalize_hourly_load,
        outputs,
        "live_hourly_load",
        pace,
    )


def _finalize_hourly_load(totals: DataFrame) -> DataFrame:
    metric_cols = (
        "trips",
        "unique_pickup_zones",
        "avg_duration_minutes",
        "total_revenue",
    )
    return compute_hourly_metrics(totals).select(*HOUR_KEYS, *metric_cols)


def start_congestion_windows(
    trips_df: DataFrame,
    outputs: Outputs,
    pace: Pace = AVAILABLE_NOW,
    step_minutes: int = 15,
    steps: int = 4,
) -> StreamingTable:
    """Maintain congestion and speed metrics over sliding windows of ``steps * step_minutes`` minutes.

    Trips are pre-aggregated into tumbling windows by pickup time, so only those totals are exploded
    across the overlapping sliding windows.
    """
    totals = (
        measurable_trips(trips_df)
        .groupBy(window(PICKUP, f"{step_minutes} minutes"))
        .agg(
            count("*").alias("trips"),
            F.sum("congestion_candidate").alias("congested_trips"),
            F.sum("trip_distance_km").alias("trip_distance_km"),
            F.sum("duration_seconds").alias("duration_seconds"),
        )
    )
    finalize = partial(
        _aggregate_sliding_windows, step_minutes=step_minutes, steps=steps
    )
    return start_summary_stream(
        totals, finalize, outputs, "live_congestion_windows", pace
    )


def _aggregate_sliding_windows(
    totals: DataFrame, step_minutes: int, steps: int
) -> DataFrame:
    window_starts = (
        expr(f"window.start - INTERVAL {offset * step_minutes} MINUTES")
        for offset in range(steps)
    )
    return (
        totals.withColumn("window_start", explode(array(*window_starts)))
        .groupBy("window_start")
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("congested_trips").alias("congested_trips"),
            (F.sum("congested_trips") / F.sum("trips")).alias("congestion_share"),
            overall_speed_kmh().alias("agg_speed_kmh"),
        )
    )


def start_zone_leaderboard(
    trips_df: DataFrame,
    lookup: DataFrame,
    outputs: Outputs,
    pace: Pace = AVAILABLE_NOW,
    k: int = 10,
) -> StreamingTable:
    """Maintain each month's top ``k`` known zones by pickups. All zones are counted, so any can enter the ranking."""
    pickups_df = trips_df.select(
        month_start(PICKUP).alias("pickup_month"), "pulocationid"
    ).dropna()
    totals = count_trips_by(pickups_df, "pickup_month", "pulocationid")
    return start_summary_stream(
        totals,
        partial(_rank_top_zones, lookup=lookup, k=k),
        outputs,
        "live_zone_leaderboard",
        pace,
    )


def _rank_top_zones(totals: DataFrame, lookup: DataFrame, k: int) -> DataFrame:
    enriched_df = totals.join(zone_labels(lookup, "pulocationid"), "pulocationid")
    ranked_df = top_rows_per_group(
        enriched_df, ["pickup_month"], [desc("trips"), "pulocationid"], k
    )
    return ranked_df.select(
        "pickup_month", "place", "pulocationid", "zone_name", "trips"
    )


def stream_hourly_load(
    spark: SparkSession,
    input_base: str,
    output_base: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update the hourly load table with new 2024 trips."""
    trips_df = stream_trips(spark, input_base, ZONE, pace)
    return start_hourly_load(
        trips_df, Outputs.under(spark, output_base), pace
    ).when_caught_up()


def stream_congestion_windows(
    spark: SparkSession,
    input_base: str,
    output_base: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update city-wide speed and congestion metrics over one-hour windows that slide every 15 minutes."""
    trips_df = stream_trips(spark, input_base, COORD, pace)
    return start_congestion_windows(
        trips_df, Outputs.under(spark, output_base), pace
    ).when_caught_up()


def stream_zone_leaderboard(
    spark: SparkSession,
    input_base: str,
    output_base: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update the monthly top ten pickup zones, enriched with zone names."""
    trips_df = stream_trips(spark, input_base, ZONE, pace)
    lookup = read_lookup(spark, input_base)
    return start_zone_leaderboard(
        trips_df, lookup, Outputs.under(spark, output_base), pace
    ).when_caught_up()
