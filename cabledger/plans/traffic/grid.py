"""Grid-based congestion metrics, corridors and congestion clusters for trips with coordinates but no zones."""

from __future__ import annotations

from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    expr,
    lit,
)

from cabledger.functions.clock import timestamp_ntz_literal
from cabledger.functions.geo import CELLS_PER_DEGREE, grid_cell
from cabledger.operators.components import connected_components
from cabledger.operators.ranking import top_rows_per_group, with_grand_total
from cabledger.operators.trips import measurable_trips, overall_speed_kmh
from cabledger.operators.zones import count_trips_by
from cabledger.sources.layouts import COORD, COORDINATES
from cabledger.sources.tables import read_trips
from cabledger.sources.workspace import checkpointed

GRID_ROUTE_KEYS = ("from_lat", "from_lon", "to_lat", "to_lon")

# A cell-hour ID encodes (hour, cell row, cell column) as digits in a base large enough to cover
# the globe, so IDs sort in tuple order and neighbours lie at fixed offsets.
_CELL_HOUR_ID_BASE = 400 * CELLS_PER_DEGREE
_EPOCH_DATE = date(1, 1, 1)
_NEIGHBOUR_OFFSETS = [
    (hour * _CELL_HOUR_ID_BASE + row) * _CELL_HOUR_ID_BASE + column
    for hour, row, column in product((-1, 0, 1), repeat=3)
]
_HOURS_PER_BLOCK = 48


def with_grid_route(trips: DataFrame) -> DataFrame:
    """Add the pickup and dropoff grid cell columns."""
    return trips.withColumns(dict(zip(GRID_ROUTE_KEYS, map(grid_cell, COORDINATES))))


def compute_congestion_by_cell(measurable_trips: DataFrame) -> DataFrame:
    """Aggregate trip count, congestion, speed and detour ratio per pickup cell and time band."""
    cell_keys = (
        grid_cell("pickup_latitude").alias("cell_lat"),
        grid_cell("pickup_longitude").alias("cell_lon"),
    )
    return measurable_trips.groupBy(*cell_keys, "time_band").agg(
        count("*").alias("trips"),
        F.sum("congestion_candidate").alias("congested_trips"),
        avg("congestion_candidate").alias("congestion_share"),
        overall_speed_kmh().alias("agg_speed_kmh"),
        avg("detour_ratio").alias("avg_detour_ratio"),
    )


def get_busiest_grid_routes(measurable_trips: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` grid routes by trip count in each time band."""
    routes = (
        with_grid_route(measurable_trips)
        .groupBy("time_band", *GRID_ROUTE_KEYS)
        .agg(
            count("*").alias("trips"),
            avg("duration_minutes").alias("avg_duration_minutes"),
        )
    )
    ranked = top_rows_per_group(
        routes, ["time_band"], [desc("trips"), *GRID_ROUTE_KEYS], k
    )
    return ranked.select(
        "time_band", "place", *GRID_ROUTE_KEYS, "trips", "avg_duration_minutes"
    )


def find_corridors(
    measurable_trips: DataFrame, share_denominator: int = 500
) -> DataFrame:
    """Return the grid routes with at least 1/``share_denominator`` of all trips, and their ``trips`` counts.

    The city grid bounds the route cardinality, so exact counts are used instead of a sketch.
    """
    routes = with_grand_total(
        count_trips_by(with_grid_route(measurable_trips), *GRID_ROUTE_KEYS),
        "trips",
        "all_trips",
    )
    return routes.filter(col("trips") * share_denominator >= col("all_trips")).drop(
        "all_trips"
    )


def find_congestion_clusters(measurable_trips: DataFrame) -> DataFrame:
    """Find connected components of cell-hours with a congested pickup, each identified by its earliest cell-hour.

    Cell-hours are adjacent if their hours, cell rows and cell columns each differ by at most one. Trips are
    pre-aggregated per cell-hour, so the graph size is bounded by the grid and the date range.
    """
    congested_trips = measurable_trips.filter("congestion_candidate = 1")
    nodes = checkpointed(
        count_trips_by(
            congested_trips.select(_encode_cell_hour_id().alias("node")), "node"
        )
    )
    forward_offsets = lit([offset for offset in _NEIGHBOUR_OFFSETS if offset > 0])
    candidate_edges = nodes.select(
        col("node").alias("low"), explode(forward_offsets).alias("offset")
    )
    edges = candidate_edges.selectExpr("low", "low + offset AS high").join(
        nodes, expr("high = node"), "left_semi"
    )
    roots = connected_components(
        edges, block_span=_HOURS_PER_BLOCK * _CELL_HOUR_ID_BASE**2
    )
    clusters = (
        nodes.join(roots, "node", "left")
        .groupBy(coalesce("root", "node").alias("first"))
        .agg(
            F.max("node").alias("last"),
            count("*").alias("spots"),
            F.sum("trips").alias("congested_trips"),
        )
    )
    return clusters.select(
        _decode_hour("first").alias("first_hour"),
        expr(
            f"int(first DIV {_CELL_HOUR_ID_BASE} % {_CELL_HOUR_ID_BASE} - {_CELL_HOUR_ID_BASE // 2})"
        ).alias("cell_lat"),
        expr(f"int(first % {_CELL_HOUR_ID_BASE} - {_CELL_HOUR_ID_BASE // 2})").alias(
            "cell_lon"
        ),
        _decode_hour("last").alias("last_hour"),
        "spots",
        "congested_trips",
    )


def _encode_cell_hour_id() -> Column:
    hour = datediff("pickup_date", timestamp_ntz_literal(_EPOCH_DATE)).cast(
        "bigint"
    ) * 24 + col("pickup_hour")
    row, column = (
        grid_cell(f"pickup_{axis}") + _CELL_HOUR_ID_BASE // 2
        for axis in ("latitude", "longitude")
    )
    return (hour * _CELL_HOUR_ID_BASE + row) * _CELL_HOUR_ID_BASE + column


def _decode_hour(id_column: str) -> Column:
    return timestamp_ntz_literal(_EPOCH_DATE) + expr(
        f"INTERVAL 1 HOUR * ({id_column} DIV {_CELL_HOUR_ID_BASE**2})"
    )


def congestion_grid(spark: SparkSession, input_base: str) -> DataFrame:
    """Report speed, detours and congestion by pickup cell and time band."""
    return compute_congestion_by_cell(
        measurable_trips(read_trips(spark, input_base, COORD))
    )


def top_grid_routes(spark: SparkSession, input_base: str) -> DataFrame:
    """Report the three busiest grid routes in each time band."""
    return get_busiest_grid_routes(
        measurable_trips(read_trips(spark, input_base, COORD))
    )


def frequent_grid_routes(spark: SparkSession, input_base: str) -> DataFrame:
    """Report the grid routes that each account for at least 0.2% of all trips."""
    frequent_routes = find_corridors(
        measurable_trips(read_trips(spark, input_base, COORD))
    )
    return frequent_routes.withColumnRenamed("trips", "trips_estimate")


def congestion_episodes(spark: SparkSession, input_base: str) -> DataFrame:
    """Report spatiotemporal clusters of congested trips, with their extent and size."""
    return find_congestion_clusters(
        measurable_trips(read_trips(spark, input_base, COORD))
    )
