"""OLAP cube for dashboards: trip counts and revenue across four dimensions, with all subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, grouping_id

from cabledger.functions.clock import month_start
from cabledger.operators.trips import filter_valid_trips
from cabledger.operators.zones import UNKNOWN, zone_labels
from cabledger.sources.layouts import PICKUP, ZONE
from cabledger.sources.lookup import read_lookup
from cabledger.sources.tables import read_trips, write_table
from cabledger.sources.workspace import Outputs

DIMENSIONS = ("pickup_month", "time_band", "pickup_borough", "payment_type")


def build_revenue_cube(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Aggregate valid trips by every subset of ``DIMENSIONS``.

    A rolled-up dimension is null and sets its bit in the grouping ID ``summed_over``: 8 for the first,
    down to 1 for the last. Trips are pre-aggregated by zone, which shrinks the input to the lookup join
    and the 16 grouping sets while keeping distinct zone counts exact in every subtotal.
    """
    group_keys = (
        month_start(PICKUP).alias("pickup_month"),
        "time_band",
        "pulocationid",
        "payment_type",
    )
    zone_totals = (
        filter_valid_trips(trips)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("rows"),
            F.sum("total_amount").alias("revenue"),
            F.sum("duration_seconds").alias("seconds"),
        )
    )
    boroughs = zone_labels(lookup, "pulocationid", "pickup_borough", "borough")
    cube = (
        zone_totals.join(boroughs, "pulocationid", "left")
        .fillna(UNKNOWN, ["pickup_borough"])
        .cube(*DIMENSIONS)
        .agg(
            grouping_id().cast("int").alias("summed_over"),
            F.sum("rows").alias("trips"),
            F.sum("revenue").alias("total_revenue"),
            (F.sum("seconds") / 60 / F.sum("rows")).alias("avg_duration_minutes"),
            count_distinct("pulocationid").alias("unique_pickup_zones"),
        )
    )
    return cube.select("summed_over", *cube.drop("summed_over").columns)


def revenue_cube(
    spark: SparkSession, input_base: str, output_base: str | None = None
) -> DataFrame:
    """Publish trips and revenue by month, time band, borough and payment type, with all subtotals."""
    cube = build_revenue_cube(
        read_trips(spark, input_base, ZONE), read_lookup(spark, input_base)
    )
    return write_table(cube, Outputs.under(spark, output_base).table("revenue_cube"))
