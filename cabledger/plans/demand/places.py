"""Demand by zone, borough and route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    trunc,
    when,
    xxhash64,
)

from cabledger.functions.stats import percent
from cabledger.operators.frames import unpivot_groups
from cabledger.operators.pagerank import pagerank
from cabledger.operators.ranking import top_rows_per_group
from cabledger.operators.trips import (
    overall_speed_kmh,
    filter_paid_trips,
    filter_routed_trips,
    filter_valid_trips,
)
from cabledger.operators.zones import (
    UNKNOWN,
    count_by_zone_name,
    count_trips_by,
    with_route_labels,
    zone_labels,
)
from cabledger.settings import DEFAULT_WINDOW_NUMBER, TripWindow
from cabledger.sources.layouts import ROUTE_KEYS, ZONE
from cabledger.sources.lookup import read_lookup
from cabledger.sources.tables import read_trips

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def get_busiest_zones_by_hour(trips: DataFrame, lookup: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` zones in the lookup by valid pickups per hour, separately for weekdays and weekends."""
    group_keys = ["is_weekend", "pickup_hour"]
    counts = count_trips_by(filter_valid_trips(trips), *group_keys, "pulocationid")
    labelled_counts = counts.join(zone_labels(lookup, "pulocationid"), "pulocationid")
    with_share = labelled_counts.withColumn(
        "share_pct",
        percent("trips", F.sum("trips").over(Window.partitionBy(*group_keys))),
    )
    ranked = top_rows_per_group(
        with_share, group_keys, [desc("trips"), "pulocationid"], k
    )
    return ranked.select(
        *group_keys, "place", "pulocationid", "zone_name", "trips", "share_pct"
    )


def build_origin_destination_table(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute volume, duration, speed and revenue per route. Zones missing from the lookup get null names."""
    routes = (
        filter_routed_trips(trips)
        .groupBy(*ROUTE_KEYS)
        .agg(
            count("*").alias("trips"),
            avg("duration_minutes").alias("avg_duration_minutes"),
            overall_speed_kmh().alias("agg_speed_kmh"),
            F.sum("total_amount").alias("total_revenue"),
        )
    )
    origin_trips = F.sum("trips").over(Window.partitionBy("pulocationid"))
    return with_route_labels(routes, lookup, "zone").select(
        *ROUTE_KEYS,
        "pickup_zone",
        "dropoff_zone",
        "trips",
        percent("trips", origin_trips).alias("origin_share_pct"),
        "avg_duration_minutes",
        "agg_speed_kmh",
        "total_revenue",
    )


def compute_borough_flows(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute valid trips, revenue and net trips (outbound minus reverse) per time band and borough pair."""
    borough_cols = ["pickup_borough", "dropoff_borough"]
    routes = (
        filter_valid_trips(trips)
        .groupBy("time_band", *ROUTE_KEYS)
        .agg(count("*").alias("trips"), F.sum("total_amount").alias("total_revenue"))
    )
    flows = (
        with_route_labels(routes, lookup, "borough")
        .fillna(UNKNOWN, borough_cols)
        .groupBy("time_band", *borough_cols)
        .agg(
            F.sum("trips").alias("trips"), F.sum("total_revenue").alias("total_revenue")
        )
    )
    bidirectional_trips = F.sum("trips").over(
        Window.partitionBy("time_band", least(*borough_cols), greatest(*borough_cols))
    )
    outbound_trips = col("trips")
    reverse_trips = when(
        expr("pickup_borough = dropoff_borough"), outbound_trips
    ).otherwise(bidirectional_trips - outbound_trips)
    return flows.withColumn("net_trips", outbound_trips - reverse_trips)


def estimate_distinct_routes(trips: DataFrame) -> DataFrame:
    """Compute exact trip counts and approximate distinct route counts per day, month and year.

    A single scan builds daily HyperLogLog sketches, which are merged for the longer periods.
    """
    daily_sketches = (
        filter_routed_trips(trips)
        .groupBy("pickup_date")
        .agg(
            count("*").alias("trips"),
            hll_sketch_agg(xxhash64(*ROUTE_KEYS), _HLL_LG_CONFIG_K).alias("routes"),
        )
    )
    periods = {
        "day": {"period_start": col("pickup_date")},
        "month": {"period_start": trunc("pickup_date", "month")},
        "year": {"period_start": trunc("pickup_date", "year")},
    }
    return (
        daily_sketches.select(unpivot_groups("grain", periods), "trips", "routes")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("trips").alias("trips"),
            hll_sketch_estimate(hll_union_agg("routes")).alias("routes_estimate"),
        )
    )


def trips_by_zone_name(
    spark: SparkSession, input_base: str, join_strategy: str | None = None
) -> DataFrame:
    """Count paid trips per pickup zone name. IDs that share a name are counted together."""
    paid_trips = filter_paid_trips(read_trips(spark, input_base, ZONE))
    return count_by_zone_name(
        paid_trips, read_lookup(spark, input_base), "pulocationid", join_strategy
    )


def top_zones_per_hour(
    spark: SparkSession, input_base: str, window_number: int = DEFAULT_WINDOW_NUMBER
) -> DataFrame:
    """Report the top k pickup zones for each hour of the day, where ``window_number`` determines k."""
    k = TripWindow.from_number(window_number).top_k
    return get_busiest_zones_by_hour(
        read_trips(spark, input_base, ZONE), read_lookup(spark, input_base), k
    )


def route_matrix(spark: SparkSession, input_base: str) -> DataFrame:
    """Build the full origin-destination table, with zone names."""
    return build_origin_destination_table(
        read_trips(spark, input_base, ZONE), read_lookup(spark, input_base)
    )


def borough_flows(spark: SparkSession, input_base: str) -> DataFrame:
    """Report traffic and net flow between boroughs per time band."""
    return compute_borough_flows(
        read_trips(spark, input_base, ZONE), read_lookup(spark, input_base)
    )


def distinct_routes_estimate(spark: SparkSession, input_base: str) -> DataFrame:
    """Report the approximate number of distinct routes per day, month and year."""
    return estimate_distinct_routes(read_trips(spark, input_base, ZONE))


def zone_flow_rank(spark: SparkSession, input_base: str) -> DataFrame:
    """Rank zones by PageRank on the route graph, weighted by trip count."""
    routes = count_trips_by(
        filter_routed_trips(read_trips(spark, input_base, ZONE)), *ROUTE_KEYS
    )
    return pagerank(routes.toDF("source", "target", "weight")).toDF(
        "locationid", "score", "departures", "arrivals"
    )
