"""Imputation of missing trip values from per-route medians and modes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from cabledger.operators.frames import unpivot_groups
from cabledger.operators.joins import skew_safe_join
from cabledger.operators.quantiles import MEDIAN, quantile_at, with_ranks
from cabledger.sources.layouts import ROUTE_KEYS, ZONE
from cabledger.sources.tables import read_trips, write_table
from cabledger.sources.workspace import Outputs, checkpointed

# Maps each imputed column to the flag column that marks its imputed rows.
IMPUTATION_FLAG_COLUMNS = {
    "trip_distance": "distance_filled",
    "passenger_count": "passengers_filled",
    "ratecodeid": "ratecode_filled",
}


def compute_imputation_values(trips: DataFrame) -> DataFrame:
    """Compute each route's median distance, median passenger count and modal rate code as ``usual_<column>``.

    Values are counted in a single scan, so even a high-volume route reduces to one row per distinct value.
    """

    def observed_value(column: str) -> Column:
        return when(~_is_missing(column), col(column))

    values = {
        "trip_distance": {
            "measure": observed_value("trip_distance"),
            "code": lit(None),
        },
        "passenger_count": {
            "measure": observed_value("passenger_count").cast("double"),
            "code": lit(None),
        },
        "ratecodeid": {"measure": lit(None), "code": observed_value("ratecodeid")},
    }
    unpivoted = trips.dropna(subset=ROUTE_KEYS).select(
        *ROUTE_KEYS, unpivot_groups("column", values)
    )
    observations = unpivoted.dropna("all", subset=["measure", "code"])
    value_counts = observations.groupBy(*observations.columns).agg(
        count("*").alias("rows")
    )
    column_stats = (
        with_ranks(value_counts, [*ROUTE_KEYS, "column"], "measure")
        .groupBy(*ROUTE_KEYS, "column")
        .agg(
            quantile_at("measure", MEDIAN).alias("median"),
            min_by("code", struct(-col("rows"), "code")).alias("mode"),
        )
    )
    return column_stats.groupBy(*ROUTE_KEYS).agg(
        expr(
            "max(median) FILTER (WHERE column = 'trip_distance') AS usual_trip_distance"
        ),
        expr(
            "int(max(median) FILTER (WHERE column = 'passenger_count')) AS usual_passenger_count"
        ),
        F.max("mode").alias("usual_ratecodeid"),
    )


def impute_missing_values(trips: DataFrame) -> DataFrame:
    """Impute and flag missing values, leaving them unchanged if the route is null or has no observed value."""
    flags = {
        flag: _is_missing(name) & isnotnull(f"usual_{name}")
        for name, flag in IMPUTATION_FLAG_COLUMNS.items()
    }
    values = {
        name: expr(f"if({flag}, usual_{name}, {name})")
        for name, flag in IMPUTATION_FLAG_COLUMNS.items()
    }
    imputed_trips = (
        skew_safe_join(
            trips, checkpointed(compute_imputation_values(trips)), ROUTE_KEYS, "left"
        )
        .withColumns(flags)
        .withColumns(values)
    )
    return imputed_trips.select(*trips.columns, *IMPUTATION_FLAG_COLUMNS.values())


def trip_gap_filling(
    spark: SparkSession, input_base: str, output_base: str | None = None
) -> DataFrame:
    """Write the 2024 trips with missing distances, passenger counts and rate codes imputed per route."""
    imputed_trips = impute_missing_values(read_trips(spark, input_base, ZONE))
    return write_table(
        imputed_trips, Outputs.under(spark, output_base).table("repaired_zone_trips")
    )


def _is_missing(column: str) -> Column:
    """Check whether the value is null or, for ``trip_distance``, not positive."""
    return (
        expr("(trip_distance > 0) IS NOT TRUE")
        if column == "trip_distance"
        else isnull(column)
    )
