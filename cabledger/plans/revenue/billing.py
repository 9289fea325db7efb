"""Billing reconciliation, refund matching and fare outlier detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    isnull,
    when,
    xxhash64,
)

from cabledger.functions.money import cents
from cabledger.operators.frames import union_years
from cabledger.operators.joins import fits_broadcast, skew_safe_join
from cabledger.operators.quantiles import (
    LOWER_QUARTILE,
    UPPER_QUARTILE,
    quantile_at,
    with_ranks,
)
from cabledger.operators.trips import filter_routed_trips
from cabledger.operators.upsert import TRIP_IDENTITY
from cabledger.sources.layouts import CHARGES, ROUTE_KEYS, ZONE
from cabledger.sources.tables import read_trips, read_years
from cabledger.sources.workspace import checkpointed


def reconcile_totals(trips: DataFrame) -> DataFrame:
    """Compare totals with itemized charges, and return the trip count and discrepancy per vendor and outcome."""
    discrepancy = cents("total_amount") - sum(map(cents, CHARGES))
    discrepancies = trips.select("vendorid", discrepancy.alias("gap"))
    outcome = (
        when(isnull("gap"), "incomplete")
        .when(col("gap") > 0, "total_higher")
        .when(col("gap") < 0, "total_lower")
        .otherwise("equal")
    )
    return discrepancies.groupBy("vendorid", outcome.alias("outcome")).agg(
        count("*").alias("row_count"), F.sum("gap").alias("gap_cents")
    )


def match_refunds(trips: DataFrame) -> DataFrame:
    """Count refunds, charges and unmatched refunds for each refunded trip and amount.

    Refunds and charges are counted in one aggregation, because joining them would fan out on
    duplicates. If the refund hashes are small enough to broadcast, a semi join drops charges with no
    matching refund before the shuffle; the result is the same either way.
    """
    total = col("total_amount")
    transactions = trips.filter(total != 0).select(
        *TRIP_IDENTITY, total, F.abs(total).alias("amount")
    )
    key_hash = xxhash64(*TRIP_IDENTITY, "amount")
    refund_hashes = checkpointed(
        transactions.filter(total < 0).select(key_hash.alias("refund_hash")).distinct()
    )
    if fits_broadcast(refund_hashes):
        transactions = transactions.join(
            broadcast(refund_hashes), key_hash == col("refund_hash"), "left_semi"
        )
    counts = transactions.groupBy(*TRIP_IDENTITY, "amount").agg(
        count_if(total < 0).alias("refund_rows"),
        count_if(total > 0).alias("charge_rows"),
    )
    unmatched_refunds = expr("greatest(refund_rows - charge_rows, 0)")
    return counts.filter("refund_rows > 0").withColumn(
        "unmatched_refunds", unmatched_refunds
    )


def find_fare_outliers(
    trips: DataFrame, min_trips: int = 5, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return valid trips billed more than ``iqr_multiplier`` interquartile ranges outside their route's quartiles."""
    trip_totals = filter_routed_trips(trips).select(
        *TRIP_IDENTITY, cents("total_amount").alias("total_cents")
    )
    fare_counts = trip_totals.groupBy(*ROUTE_KEYS, "total_cents").agg(
        count("*").alias("rows")
    )
    quartiles = (
        with_ranks(fare_counts, ROUTE_KEYS, "total_cents")
        .filter(col("group_rows") >= min_trips)
        .groupBy(*ROUTE_KEYS)
        .agg(
            quantile_at("total_cents", LOWER_QUARTILE).alias("q1_cents"),
            quantile_at("total_cents", UPPER_QUARTILE).alias("q3_cents"),
        )
    )
    threshold = expr("q3_cents - q1_cents") * iqr_multiplier
    above_q3 = expr("total_cents - q3_cents")
    below_q1 = expr("q1_cents - total_cents")
    side = when(above_q3 > threshold, "high").when(below_q1 > threshold, "low")
    return (
        skew_safe_join(trip_totals, checkpointed(quartiles), ROUTE_KEYS)
        .withColumn("side", side)
        .filter("side IS NOT NULL")
    )


def total_reconciliation(spark: SparkSession, input_base: str) -> DataFrame:
    """Reconcile billed totals against the sum of their charges, per year and vendor."""
    return union_years(read_years(spark, input_base), reconcile_totals)


def refund_matching(spark: SparkSession, input_base: str) -> DataFrame:
    """Match refunds (negative totals) to the charges they reverse, and report unmatched refunds."""
    return match_refunds(read_trips(spark, input_base, ZONE))


def route_fare_outliers(spark: SparkSession, input_base: str) -> DataFrame:
    """Report trips whose billed total is an outlier for their route."""
    return find_fare_outliers(read_trips(spark, input_base, ZONE))
