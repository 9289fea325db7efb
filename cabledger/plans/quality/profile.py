"""Data profiling for the trip tables: schemas, nulls, distributions and outliers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last, expr

from cabledger.functions.clock import month_start
from cabledger.operators.frames import union_years
from cabledger.operators.profiling import describe, log_histogram, null_profile
from cabledger.operators.ranking import top_rows_per_score
from cabledger.operators.trips import with_motion_metrics
from cabledger.sources.layouts import CHARGES, LAYOUTS, PICKUP, ZONE
from cabledger.sources.tables import create_small_df, read_raw_table, read_years

_MEASURES = (
    "passenger_count",
    "trip_distance",
    *CHARGES,
    "total_amount",
    "duration_minutes",
)
_SCHEMA_COMPARISON_SCHEMA = "table_name string, column_no int, column_name string, data_type string, other_column_no int"


def compare_schemas(tables: Mapping[str, DataFrame]) -> DataFrame:
    """List the columns of two tables, each with its position in the other table, matching names case-insensitively."""
    left, right = tables.values()
    rows = []
    for (table_name, df), other_df in zip(tables.items(), (right, left)):
        other_positions = {
            name.lower(): position for position, name in enumerate(other_df.columns, 1)
        }
        for position, (name, data_type) in enumerate(df.dtypes, 1):
            rows.append(
                (
                    table_name,
                    position,
                    name,
                    data_type,
                    other_positions.get(name.lower()),
                )
            )
    return create_small_df(left.sparkSession, rows, _SCHEMA_COMPARISON_SCHEMA)


def build_outlier_scores() -> dict[str, Column]:
    """Return a score expression for each kind of outlier, for use on the output of ``with_motion_metrics``."""
    return {
        "distance": col("trip_distance"),
        "duration": col("duration_minutes"),
        "negative_total": expr("if(total_amount < 0, -total_amount, NULL)"),
    }


def extreme_trips(
    trips: DataFrame, k: int = 5, maxima: DataFrame | None = None
) -> DataFrame:
    """Return the ``k`` longest distances, longest durations and most negative totals, labeled by ``kind``."""
    output_cols = ("trip_distance", "duration_minutes", "total_amount")
    tiebreakers = list(map(desc_nulls_last, output_cols))
    return top_rows_per_score(
        with_motion_metrics(trips).select(*output_cols),
        "kind",
        build_outlier_scores(),
        tiebreakers,
        k,
        maxima,
    )


def schema_profile(spark: SparkSession, input_base: str) -> DataFrame:
    """Compare the stored schemas of the two trip tables."""
    return compare_schemas(
        {
            layout.table: read_raw_table(spark, input_base, layout.table)
            for layout in LAYOUTS
        }
    )


def anomaly_listing(spark: SparkSession, input_base: str) -> DataFrame:
    """List each year's five longest distances, longest durations and most negative totals."""
    return union_years(read_years(spark, input_base), extreme_trips)


def numeric_summary(spark: SparkSession, input_base: str) -> DataFrame:
    """Compute summary statistics (count, mean, spread and range) for every measure in both years."""
    return union_years(
        read_years(spark, input_base),
        lambda trips: describe(with_motion_metrics(trips), _MEASURES),
    )


def log_histograms(spark: SparkSession, input_base: str) -> DataFrame:
    """Compute log2-binned histograms of trip distance and total amount for both years."""
    measures = ("trip_distance", "total_amount")
    return union_years(
        read_years(spark, input_base), lambda trips: log_histogram(trips, measures)
    )


def monthly_null_profile(spark: SparkSession, input_base: str) -> DataFrame:
    """Compute each column's null rate by vendor and month in the 2024 table, to detect degrading feeds."""
    trips = read_raw_table(spark, input_base, ZONE.table)
    return null_profile(
        trips, by=["vendorid", month_start(PICKUP).alias("pickup_month")]
    )
