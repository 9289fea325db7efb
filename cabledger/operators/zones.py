"""Joins with the zone lookup table.

The lookup is maintained manually and contains duplicate IDs, so it is deduplicated before any join.
Trips are pre-aggregated by ID before joining, which prevents busy zones from causing skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from cabledger.functions.stats import percent
from cabledger.operators.joins import with_join_hint
from cabledger.sources.layouts import ROUTE_KEYS

# Placeholder for a missing borough or service zone.
UNKNOWN = "Unknown"


def zone_labels(
    lookup: DataFrame,
    join_key: str,
    output_col: str = "zone_name",
    label_col: str = "zone",
) -> DataFrame:
    """Return one row per zone ID (as ``join_key``) with its minimum non-null ``label_col`` as ``output_col``."""
    non_null_lookup = lookup.filter("locationid IS NOT NULL")
    return non_null_lookup.groupBy(col("locationid").alias(join_key)).agg(
        F.min(label_col).alias(output_col)
    )


def with_route_labels(
    routes: DataFrame, lookup: DataFrame, label_col: str
) -> DataFrame:
    """Add ``pickup_<label_col>`` and ``dropoff_<label_col>`` from the zone lookup."""
    for endpoint, join_key in zip(("pickup", "dropoff"), ROUTE_KEYS):
        routes = routes.join(
            zone_labels(lookup, join_key, f"{endpoint}_{label_col}", label_col),
            join_key,
            "left",
        )
    return routes


def count_trips_by(trips: DataFrame, *keys: str) -> DataFrame:
    """Count rows by ``keys`` into a ``trips`` column, including groups with null keys."""
    return trips.groupBy(*keys).agg(count("*").alias("trips"))


def count_by_zone_name(
    trips: DataFrame, lookup: DataFrame, join_key: str, join_strategy: str | None = None
) -> DataFrame:
    """Count trips per zone name, looked up by ``join_key``. Unmatched and null IDs are dropped."""
    labelled_counts = count_trips_by(trips, join_key).join(
        with_join_hint(zone_labels(lookup, join_key), join_strategy), join_key
    )
    return labelled_counts.groupBy("zone_name").agg(F.sum("trips").alias("trips"))


def summarise_join_coverage(
    counts: DataFrame, lookup: DataFrame, join_key: str
) -> DataFrame:
    """Summarise ``count_trips_by`` output as one row of matched, unmatched and null ``join_key`` totals."""
    lookup_keys = zone_labels(lookup, join_key).select(
        join_key, lit(True).alias("known")
    )
    joined = counts.join(lookup_keys, join_key, "left")
    is_unmatched = isnotnull(join_key) & isnull("known")
    conditions = {
        "total_rows": lit(True),
        "matched_rows": col("known"),
        "null_key_rows": isnull(join_key),
        "unmatched_rows": is_unmatched,
    }
    counts = joined.agg(
        *(
            zeroifnull(F.sum(when(condition, col("trips")))).alias(name)
            for name, condition in conditions.items()
        ),
        count_if(is_unmatched).alias("unmatched_ids"),
    )
    return counts.withColumn("joinability_pct", percent("matched_rows", "total_rows"))
