"""Impact of duplicate records and late-arriving data on reported revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when, zeroifnull

from cabledger.functions.clock import month_start
from cabledger.functions.money import cents
from cabledger.operators.frames import union_by_name, union_years
from cabledger.operators.joins import skew_safe_join
from cabledger.operators.upsert import TRIP_KEY, get_latest_versions, with_trip_key
from cabledger.sources.layouts import PICKUP, ZONE
from cabledger.sources.tables import read_late_trips, read_trips, read_years
from cabledger.sources.workspace import checkpointed


def overcounting(trips: DataFrame) -> DataFrame:
    """Count rows and exact duplicates per vendor and pickup month, with the overcounted revenue in cents."""
    record_counts = trips.groupBy(*trips.columns).agg(count("*").alias("copies"))
    duplicate_count = col("copies") - 1
    return record_counts.groupBy(
        "vendorid", month_start(PICKUP).alias("pickup_month")
    ).agg(
        F.sum("copies").alias("row_count"),
        F.sum(duplicate_count).alias("repeated_rows"),
        F.max("copies").alias("most_copies"),
        zeroifnull(F.sum(duplicate_count * cents("total_amount"))).alias(
            "overcounted_cents"
        ),
    )


def preview_upsert_effects(
    existing_trips: DataFrame, late_trips: DataFrame
) -> DataFrame:
    """Summarize a dry-run upsert of ``late_trips`` into ``existing_trips`` by pickup month and ``effect``.

    An incoming trip is "added" if it has no existing row. If its latest total equals that of every
    matching row, it is "unchanged", or "deduplicated" if it replaces multiple rows. Otherwise it is
    "voided" if that total is 0, and "corrected" if not. Null totals are treated as 0. Nothing is written.
    """
    total_cents = zeroifnull(cents("total_amount"))
    updates = checkpointed(
        get_latest_versions(late_trips).select(
            *TRIP_KEY, total_cents.alias("new_cents")
        )
    )
    matched = skew_safe_join(
        with_trip_key(existing_trips), updates.select(*TRIP_KEY), TRIP_KEY, "left_semi"
    )
    trips = (
        union_by_name(
            [updates, matched.select(*TRIP_KEY, total_cents.alias("old_cents"))]
        )
        .groupBy(*TRIP_KEY)
        .agg(
            F.sum("new_cents").alias("new_cents"),
            zeroifnull(F.sum("old_cents")).alias("old_cents"),
            count("old_cents").alias("old_rows"),
            expr(
                "min(old_cents) = sum(new_cents) AND max(old_cents) = sum(new_cents)"
            ).alias("is_resend"),
        )
    )
    effect = (
        when(col("old_rows") == 0, "added")
        .when(col("is_resend") & (col("old_rows") == 1), "unchanged")
        .when(col("is_resend"), "deduplicated")
        .when(col("new_cents") == 0, "voided")
        .otherwise("corrected")
    )
    return trips.groupBy(
        month_start(PICKUP).alias("pickup_month"), effect.alias("effect")
    ).agg(
        count("*").alias("trips"),
        F.sum("old_rows").alias("replaced_rows"),
        F.sum(expr("new_cents - old_cents")).alias("change_cents"),
    )


def repeated_record_report(spark: SparkSession, input_base: str) -> DataFrame:
    """Report each vendor's duplicate meter records and how much they overstate monthly revenue."""
    return union_years(read_years(spark, input_base), overcounting)


def revenue_restatement(spark: SparkSession, input_base: str) -> DataFrame:
    """Preview how late-arriving trips would change monthly revenue, for review before they are merged."""
    return preview_upsert_effects(
        read_trips(spark, input_base, ZONE), read_late_trips(spark, input_base)
    )
