"""Incremental table updates from late-arriving and corrected trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from cabledger.functions.clock import day_of_year
from cabledger.operators.trips import filter_valid_trips, with_calendar_features
from cabledger.operators.upsert import upsert_trips, with_null_received_at
from cabledger.plans.demand.hourly import (
    HOUR_KEYS,
    compute_hourly_metrics,
    aggregate_hourly_totals,
)
from cabledger.sources.layouts import LATE_TRIP_SCHEMA, PICKUP, ZONE
from cabledger.sources.revisable import RevisableTable
from cabledger.sources.tables import read_late_trips, read_trips
from cabledger.sources.workspace import Outputs, checkpointed

_HOURLY_LOAD_SCHEMA = (
    "pickup_date date, pickup_hour int, trips bigint, unique_pickup_zones bigint,"
    " total_revenue double, refreshed boolean"
)


def open_trip_table(spark: SparkSession, path: str) -> RevisableTable:
    """Open the trip table, partitioned by pickup day of the data year, with all other trips in partition 0.

    Corrections never change a trip's pickup day, so a delivery affects only the days it contains.
    """
    return RevisableTable(
        spark, path, LATE_TRIP_SCHEMA, part=day_of_year(PICKUP, ZONE.year)
    )


def open_hourly_load_table(spark: SparkSession, path: str) -> RevisableTable:
    """Open the hourly load table. A single partition is enough for 8,784 rows a year."""
    return RevisableTable(spark, path, StructType.fromDDL(_HOURLY_LOAD_SCHEMA))


def upsert_late_trips(table: RevisableTable, late_trips: DataFrame) -> None:
    """Upsert ``late_trips`` into the trip table, reading and rewriting only the affected partitions."""
    affected_partitions = table.parts_of(late_trips)
    if affected_partitions:
        table.revise(
            upsert_trips(table.read(affected_partitions), late_trips),
            affected_partitions,
        )
        table.remove_superseded()


def build_hourly_load_rows(trips: DataFrame, refreshed: bool = False) -> DataFrame:
    """Aggregate valid trips by hour into the schema of the hourly load table."""
    hourly_metrics = compute_hourly_metrics(
        aggregate_hourly_totals(filter_valid_trips(trips))
    )
    return hourly_metrics.select(
        *HOUR_KEYS,
        "trips",
        "unique_pickup_zones",
        "total_revenue",
        lit(refreshed).alias("refreshed"),
    )


def refresh_hourly_load(
    load_table: RevisableTable, trip_table: RevisableTable, late_trips: DataFrame
) -> None:
    """Upsert ``late_trips`` into ``trip_table`` and recompute the affected pickup hours in ``load_table``.

    Distinct zone counts cannot be updated from deltas, so these hours are rebuilt from the corrected
    daily partitions, which also include all earlier deliveries. Both steps are idempotent.
    """
    upsert_late_trips(trip_table, late_trips)
    affected_hours = checkpointed(
        with_calendar_features(late_trips).select(*HOUR_KEYS).distinct()
    )
    refreshed_rows = build_hourly_load_rows(
        trip_table.read(trip_table.parts_of(late_trips)), refreshed=True
    ).join(affected_hours, list(HOUR_KEYS), "left_semi")
    load_table.create(
        load_table.read()
        .join(affected_hours, list(HOUR_KEYS), "left_anti")
        .unionByName(refreshed_rows)
    )
    load_table.remove_superseded()


def late_trip_upsert(
    spark: SparkSession, input_base: str, output_base: str | None = None
) -> DataFrame:
    """Upsert the late deliveries into the 2024 trip table and return the updated table.

    The first run under an output base creates the table. Later runs upsert into the existing table.
    """
    trip_table = _initialize_trip_table(
        spark, input_base, Outputs.under(spark, output_base)
    )
    upsert_late_trips(trip_table, read_late_trips(spark, input_base))
    return trip_table.read()


def hourly_load_merge(
    spark: SparkSession, input_base: str, output_base: str | None = None
) -> DataFrame:
    """Incrementally refresh the hourly load table for the hours affected by late deliveries.

    This job updates the same trip table as ``late_trip_upsert``, so each run needs only that night's delivery.
    The first run under an output base builds the hourly load table from that trip table.
    """
    outputs = Outputs.under(spark, output_base)
    trip_table = _initialize_trip_table(spark, input_base, outputs)
    load_table = open_hourly_load_table(spark, outputs.revisable("hourly_load"))
    if not load_table.exists():
        load_table.create(build_hourly_load_rows(trip_table.read()))
    refresh_hourly_load(load_table, trip_table, read_late_trips(spark, input_base))
    return load_table.read()


def _initialize_trip_table(
    spark: SparkSession, input_base: str, outputs: Outputs
) -> RevisableTable:
    table = open_trip_table(spark, outputs.revisable("zone_trips"))
    if not table.exists():
        table.create(with_null_received_at(read_trips(spark, input_base, ZONE)))
    return table
