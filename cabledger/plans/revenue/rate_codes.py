"""Reports on paid trips by rate code."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from cabledger.functions.geo import KM_PER_MILE
from cabledger.functions.stats import percent
from cabledger.operators.frames import union_by_name
from cabledger.operators.trips import filter_paid_trips
from cabledger.operators.zones import (
    UNKNOWN,
    count_by_zone_name,
    count_trips_by,
    with_route_labels,
)
from cabledger.settings import DEFAULT_RUN_TAG
from cabledger.sources.csv_files import CsvFiles, open_csv
from cabledger.sources.csv_trips import read_trips_csv
from cabledger.sources.layouts import COORD, ROUTE_KEYS, ZONE
from cabledger.sources.lookup import read_lookup
from cabledger.sources.run_records import RunLog, Stopwatch
from cabledger.sources.tables import read_trips
from cabledger.sources.workspace import Outputs, checkpointed

RATE_CODE_SQL = "SELECT ratecodeid, count(*) AS trips FROM paid_trips GROUP BY ALL"


def rate_code_counts(trips: DataFrame) -> DataFrame:
    """Count paid trips per rate code, including null rate codes."""
    return count_trips_by(filter_paid_trips(trips), "ratecodeid")


def rate_code_counts_by_sql(trips: DataFrame) -> DataFrame:
    """Compute ``rate_code_counts`` with Spark SQL over the temp view ``paid_trips``."""
    filter_paid_trips(trips).createOrReplaceTempView("paid_trips")
    return trips.sparkSession.sql(RATE_CODE_SQL)


def count_rate_codes_by_zone_name(
    trips: DataFrame, lookup: DataFrame, join_strategy: str | None
) -> DataFrame:
    """Count paid trips by the name of the zone whose ID equals their rate code.

    Rate codes are not zone IDs. This join only serves as a benchmark for low-cardinality join keys.
    """
    return count_by_zone_name(
        filter_paid_trips(trips), lookup, "ratecodeid", join_strategy
    )


def summarize_rate_code_usage(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Summarize paid trips per rate code and service zone pair: count, share of the code's trips, and fares."""
    service_zone_cols = ["pickup_service_zone", "dropoff_service_zone"]
    route_totals = (
        filter_paid_trips(trips)
        .groupBy("ratecodeid", *ROUTE_KEYS)
        .agg(
            count("*").alias("trips"),
            F.sum("fare_amount").alias("fares"),
            F.sum("trip_distance").alias("miles"),
        )
    )
    zone_pair_totals = (
        with_route_labels(route_totals, lookup, "service_zone")
        .fillna(UNKNOWN, service_zone_cols)
        .groupBy("ratecodeid", *service_zone_cols)
        .agg(*(F.sum(name).alias(name) for name in ("trips", "fares", "miles")))
    )
    return zone_pair_totals.select(
        "ratecodeid",
        *service_zone_cols,
        "trips",
        percent("trips", F.sum("trips").over(Window.partitionBy("ratecodeid"))).alias(
            "code_share_pct"
        ),
        (col("fares") / col("trips")).alias("avg_fare"),
        (col("fares") / (col("miles") * KM_PER_MILE)).alias("fare_per_km"),
    )


def benchmark_rate_code_counts(
    trips: DataFrame,
    csv_files: CsvFiles,
    lookup: DataFrame,
    run_log: RunLog,
    join_strategy: str | None = "merge",
) -> DataFrame:
    """Time the Parquet, CSV and lookup join variants, and return their counts labeled by ``arm``.

    Each variant runs once, and its duration is logged in the ``rate_code_arms`` run record. The Parquet
    variant's trips remain available to SQL queries as the temp view ``paid_trips``.
    """
    filter_paid_trips(trips).createOrReplaceTempView("paid_trips")
    variants = {
        "parquet": lambda: rate_code_counts(trips),
        "csv": lambda: rate_code_counts(read_trips_csv(csv_files, COORD).trips),
        "join": lambda: count_rate_codes_by_zone_name(trips, lookup, join_strategy),
    }
    results, timings = [], {}
    for variant, build in variants.items():
        stopwatch = Stopwatch()
        results.append(checkpointed(build()).withColumn("arm", lit(variant)))
        timings[f"{variant}_seconds"] = stopwatch.seconds
    run_log.record("rate_code_arms", sum(timings.values()), **timings)
    return union_by_name(results).select("arm", "ratecodeid", "zone_name", "trips")


def rate_code_report(
    spark: SparkSession,
    input_base: str,
    output_base: str | None = None,
    run_tag: str = DEFAULT_RUN_TAG,
    join_strategy: str | None = "merge",
    coord_csv: Sequence[str] = (),
    lookup_csv: Sequence[str] = (),
) -> DataFrame:
    """Count paid 2015 trips per rate code from Parquet and CSV, and per lookup zone name, timing each variant."""
    trips = read_trips(spark, input_base, COORD)
    csv_files = open_csv(spark, input_base, COORD.name, coord_csv)
    run_log = RunLog(spark, Outputs.under(spark, output_base), run_tag=run_tag)
    return benchmark_rate_code_counts(
        trips,
        csv_files,
        read_lookup(spark, input_base, lookup_csv),
        run_log,
        join_strategy,
    )


def rate_code_counts_sql(spark: SparkSession, input_base: str) -> DataFrame:
    """Count paid 2015 trips per rate code using Spark SQL."""
    return rate_code_counts_by_sql(read_trips(spark, input_base, COORD))


def rate_codes_by_service_zone(spark: SparkSession, input_base: str) -> DataFrame:
    """Report 2024 rate code usage and fares by service zone, to find airport rates charged on non-airport trips."""
    return summarize_rate_code_usage(
        read_trips(spark, input_base, ZONE), read_lookup(spark, input_base)
    )
