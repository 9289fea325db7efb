"""Exploratory data analysis (EDA) metrics for both years, in a single long-format table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, when

from cabledger.functions.clock import day_of_month, hour_of
from cabledger.functions.stats import percent
from cabledger.operators.frames import union_by_name, union_years
from cabledger.operators.ranking import top_rows
from cabledger.operators.trips import with_motion_metrics
from cabledger.operators.zones import (
    summarise_join_coverage,
    count_trips_by,
    zone_labels,
)
from cabledger.plans.quality.profile import (
    compare_schemas,
    extreme_trips,
    build_outlier_scores,
)
from cabledger.session import run_concurrently
from cabledger.sources.layouts import LAYOUTS, PICKUP, ZONE
from cabledger.sources.lookup import read_lookup
from cabledger.sources.tables import read_raw_table, read_years, write_json
from cabledger.sources.workspace import Outputs, checkpointed


def aggregate_slot_totals(trips: DataFrame) -> DataFrame:
    """Compute row, null and negative-total counts and maximum outlier scores per hour and day in one scan."""
    agg_exprs = [
        count("*").alias("rows"),
        expr("count_if(total_amount < 0)").alias("negatives"),
        *(
            expr(f"count(*) - count(`{name}`) AS nulls_{i}")
            for i, name in enumerate(trips.columns)
        ),
        *(F.max(score).alias(kind) for kind, score in build_outlier_scores().items()),
    ]
    enriched_trips = with_motion_metrics(trips)
    slot_totals = enriched_trips.groupBy(
        hour_of(PICKUP).alias("hour"), day_of_month(PICKUP).alias("day")
    ).agg(*agg_exprs)
    # Add a zero-count row so that every column is reported even when the table is empty.
    return union_by_name([slot_totals, enriched_trips.filter("false").agg(*agg_exprs)])


def compute_table_metrics(
    slot_totals: DataFrame, columns: Sequence[str], by_day: bool
) -> DataFrame:
    """Compute column null rates, the negative-total count, and trips per hour (and per day if ``by_day`` is set).

    Unpivots the counts from ``aggregate_slot_totals`` and sums them per metric.
    """
    time_units = ("hour", "day") if by_day else ("hour",)
    stack_rows = [
        "'negative_totals', NULL, NULL, negatives",
        *(f"'null_pct', {name!r}, NULL, nulls_{i}" for i, name in enumerate(columns)),
        *(
            f"'{unit}_trips', NULL, bigint({unit}), nullif(rows, 0)"
            for unit in time_units
        ),
    ]
    unpivoted = slot_totals.selectExpr(
        "rows",
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (metric, column_name, item, share)",
    )
    total = F.sum("share")
    value = when(col("metric") == "null_pct", percent(total, F.sum("rows"))).otherwise(
        total
    )
    return (
        unpivoted.filter("share IS NOT NULL")
        .groupBy("metric", "column_name", "item")
        .agg(value.alias("metric_value"))
    )


def compute_zone_metrics(
    pickup_counts: DataFrame, lookup: DataFrame, k: int = 10
) -> DataFrame:
    """Return the percentage of pickups that match the zone lookup, and the top ``k`` matched zones with their names."""
    join_coverage = summarise_join_coverage(pickup_counts, lookup, "pulocationid")
    labeled_counts = pickup_counts.join(
        zone_labels(lookup, "pulocationid"), "pulocationid"
    )
    top_zones = top_rows(labeled_counts, [desc("trips"), "pulocationid"], k)
    return union_by_name(
        [
            join_coverage.selectExpr(
                "'joinability_pct' AS metric", "joinability_pct AS metric_value"
            ),
            top_zones.selectExpr(
                "'top_zone' AS metric",
                "pulocationid AS item",
                "zone_name",
                "trips AS metric_value",
            ),
        ]
    )


def publish_overview(
    trips_by_year: Mapping[int, DataFrame], lookup: DataFrame, outputs: Outputs
) -> DataFrame:
    """Write the metrics, outlier trips and schemas of both years as JSON, and return the metrics.

    Null rates and top zones are sorted by descending value; hours and days are sorted chronologically.
    """
    spark = lookup.sparkSession
    output_path = partial(outputs.metrics, "overview")
    aggregates = [
        count_trips_by(trips_by_year[ZONE.year], "pulocationid"),
        *(aggregate_slot_totals(trips_by_year[layout.year]) for layout in LAYOUTS),
    ]
    pickup_counts, *slot_totals = run_concurrently(
        spark, *(partial(checkpointed, df) for df in aggregates)
    )
    table_metrics, outliers = {}, {}
    for layout, totals in zip(LAYOUTS, slot_totals):
        table_metrics[layout.year] = compute_table_metrics(
            totals, trips_by_year[layout.year].columns, layout.windowed_by_day
        )
        outliers[layout.year] = extreme_trips(trips_by_year[layout.year], maxima=totals)
    metrics = union_by_name(
        [
            union_years(table_metrics),
            union_years({ZONE.year: compute_zone_metrics(pickup_counts, lookup)}),
        ]
    ).select("data_year", "metric", "column_name", "item", "zone_name", "metric_value")
    written_metrics, _, _ = run_concurrently(
        spark,
        lambda: write_json(metrics, output_path("figures")),
        lambda: write_json(union_years(outliers), output_path("anomalies")),
        lambda: write_json(
            compare_schemas(
                {layout.table: trips_by_year[layout.year] for layout in LAYOUTS}
            ),
            output_path("schemas"),
        ),
    )
    sort_value = when(col("metric").isin("null_pct", "top_zone"), col("metric_value"))
    return written_metrics.coalesce(1).orderBy(
        "data_year", "metric", sort_value.desc(), "item", "column_name"
    )


def eda_metrics_report(
    spark: SparkSession,
    input_base: str,
    output_base: str | None = None,
    prepared: bool = False,
    lookup_csv: Sequence[str] = (),
) -> DataFrame:
    """Profile both years, or their ``prepared`` windows, and publish the metrics, schemas and outlier trips as JSON."""
    if prepared:
        trips_by_year = read_years(spark, input_base, prepared)
    else:
        trips_by_year = {
            layout.year: read_raw_table(spark, input_base, layout.table)
            for layout in LAYOUTS
        }
    return publish_overview(
        trips_by_year,
        read_lookup(spark, input_base, lookup_csv),
        Outputs.under(spark, output_base),
    )
