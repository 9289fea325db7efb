"""Demand metrics by hour and time band."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bit_or, count, desc, expr, shiftright

from cabledger.functions.clock import time_band
from cabledger.functions.stats import percent
from cabledger.operators.ranking import top_rows, with_grand_total
from cabledger.operators.trips import filter_by_pickup_time, filter_valid_trips
from cabledger.settings import DEFAULT_WINDOW_NUMBER, TripWindow
from cabledger.sources.layouts import DROPOFF, PICKUP, ROUTE_KEYS, ZONE
from cabledger.sources.reports import deliver
from cabledger.sources.tables import read_trips
from cabledger.sources.workspace import Outputs

BUSIEST_HOURS_SQL = """
SELECT
    pickup_date,
    pickup_hour,
    count(*) AS trips,
    count(DISTINCT pulocationid) AS unique_pickup_zones,
    avg(passenger_count) AS avg_passenger_count,
    avg(duration_minutes) AS avg_duration_minutes,
    avg(trip_distance) AS avg_trip_distance,
    avg(total_amount) AS avg_total_amount,
    sum(total_amount) AS total_revenue
FROM valid_trips
GROUP BY ALL
ORDER BY trips DESC, round(total_revenue, 2) DESC, pickup_date, pickup_hour
LIMIT 10
"""

HOUR_KEYS = ("pickup_date", "pickup_hour")


def aggregate_hourly_totals(valid: DataFrame, count_col: str = "vendorid") -> DataFrame:
    """Pre-aggregate valid trips into additive totals per date, hour and zone block, in batch or streaming.

    ``trips`` counts rows where ``count_col`` is not null, or all rows for "*". Rows excluded from
    that count still contribute to every other metric.

    Pickup zones are stored as bitmaps, one row per block of 64 consecutive IDs in use. This is exact
    for any IDs, shuffles far less than a distinct count and, unlike one, is supported in streaming.
    """
    return valid.groupBy(
        *HOUR_KEYS, shiftright("pulocationid", 6).alias("zone_block")
    ).agg(
        count(count_col).alias("trips"),
        count("*").alias("rows"),
        bit_or(expr("shiftleft(1L, int(pulocationid & 63))")).alias("zone_bits"),
        count("passenger_count").alias("rows_with_passengers"),
        *(
            F.sum(name).alias(name)
            for name in (
                "passenger_count",
                "duration_seconds",
                "trip_distance",
                "total_amount",
            )
        ),
    )


def compute_hourly_metrics(totals: DataFrame) -> DataFrame:
    """Roll up ``aggregate_hourly_totals`` output to counts, averages, revenue and ``hour_rows`` per date and hour."""
    return totals.groupBy(*HOUR_KEYS).agg(
        F.sum("trips").alias("trips"),
        expr("zeroifnull(sum(bit_count(zone_bits)))").alias("unique_pickup_zones"),
        expr("try_divide(sum(passenger_count), sum(rows_with_passengers))").alias(
            "avg_passenger_count"
        ),
        expr("sum(duration_seconds) / 60 / sum(rows)").alias("avg_duration_minutes"),
        expr("sum(trip_distance) / sum(rows)").alias("avg_trip_distance"),
        expr("sum(total_amount) / sum(rows)").alias("avg_total_amount"),
        F.sum("total_amount").alias("total_revenue"),
        F.sum("rows").alias("hour_rows"),
    )


def hourly_load(valid: DataFrame) -> DataFrame:
    """Return ``compute_hourly_metrics`` output with each hour's time band and trips as a percentage of all valid rows."""
    metrics = compute_hourly_metrics(aggregate_hourly_totals(valid))
    return with_grand_total(metrics, "hour_rows", "all_rows").select(
        *HOUR_KEYS,
        time_band("pickup_hour").alias("time_band"),
        *metrics.drop(*HOUR_KEYS, "hour_rows").columns,
        percent("trips", "all_rows").alias("trip_share_pct"),
    )


def get_busiest_hours(hourly_load: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` hours by trip count, breaking ties by highest revenue, then earliest time.

    Revenue is rounded to cents so that floating-point summation order cannot decide a tie.
    """
    sort_order = [desc("trips"), F.round("total_revenue", 2).desc(), *HOUR_KEYS]
    return top_rows(hourly_load, sort_order, k)


def busiest_hours_by_sql(
    valid: DataFrame, question: str = BUSIEST_HOURS_SQL
) -> DataFrame:
    """Register ``valid`` as the temp view ``valid_trips`` and run the SQL query in ``question``."""
    valid.createOrReplaceTempView("valid_trips")
    return valid.sparkSession.sql(question)


def compute_load_by_time_band(valid: DataFrame) -> DataFrame:
    """Compute trip count (non-null vendors only), average minutes and miles, and revenue per time band."""
    return valid.groupBy("time_band").agg(
        count("vendorid").alias("trips"),
        avg("duration_minutes").alias("avg_duration"),
        avg("trip_distance").alias("avg_distance"),
        F.sum("total_amount").alias("total_revenue"),
    )


def window_trips(trips: DataFrame, window: TripWindow) -> DataFrame:
    """Keep valid trips picked up within ``window`` in the zone layout's year."""
    return filter_valid_trips(
        filter_by_pickup_time(trips, ZONE.year, window.hours, window.days)
    )


def build_window_load_reports(
    trips: DataFrame, window: TripWindow, k: int = 10
) -> dict[str, DataFrame]:
    """Build a window's busiest-hour and time-band reports, and register its valid trips as the view ``window_trips``."""
    valid = window_trips(trips, window)
    valid.createOrReplaceTempView("window_trips")
    return {
        "window_busiest_hours": get_busiest_hours(hourly_load(valid), k),
        "window_time_bands": compute_load_by_time_band(valid),
    }


def hourly_load_report(
    spark: SparkSession,
    input_base: str,
    output_base: str | None = None,
    window_number: int = DEFAULT_WINDOW_NUMBER,
    days: Sequence[int] | None = None,
    hours: Sequence[int] | None = None,
    k: int = 10,
    prepared: bool = False,
) -> DataFrame:
    """Report the ``k`` busiest hours of a window. If given, ``days`` and ``hours`` override the window's own.

    Also writes the time-band summary as ``window_time_bands`` and registers the window's trips as
    the temp view ``window_trips`` for SQL queries.
    """
    window = TripWindow.from_number(window_number).choosing(days, hours)
    reports = build_window_load_reports(
        read_trips(spark, input_base, ZONE, prepared), window, k
    )
    return deliver(spark, reports, "hourly_load", Outputs.under(spark, output_base))[
        "window_busiest_hours"
    ]


def window_time_band_summary(
    spark: SparkSession,
    input_base: str,
    window_number: int = DEFAULT_WINDOW_NUMBER,
    days: Sequence[int] | None = None,
    hours: Sequence[int] | None = None,
    prepared: bool = False,
) -> DataFrame:
    """Report trip count, duration, distance and revenue per time band, within a window of days and hours."""
    window = TripWindow.from_number(window_number).choosing(days, hours)
    return compute_load_by_time_band(
        window_trips(read_trips(spark, input_base, ZONE, prepared), window)
    )


def hourly_load_all_hours(spark: SparkSession, input_base: str) -> DataFrame:
    """Report demand metrics for every date and hour that has valid trips."""
    return hourly_load(filter_valid_trips(read_trips(spark, input_base, ZONE)))


def time_band_summary(spark: SparkSession, input_base: str) -> DataFrame:
    """Report trip count, duration, distance and revenue per time band."""
    return compute_load_by_time_band(
        filter_valid_trips(read_trips(spark, input_base, ZONE))
    )


def busiest_hours_sql(
    spark: SparkSession, input_base: str, question: str = BUSIEST_HOURS_SQL
) -> DataFrame:
    """Run a SQL query against the ``valid_trips`` view. The default query returns the ten busiest hours."""
    return busiest_hours_by_sql(
        filter_valid_trips(read_trips(spark, input_base, ZONE)), question
    )


def calendar_enriched_trips(spark: SparkSession, input_base: str) -> DataFrame:
    """Return valid trips enriched with duration, date, hour, weekday, weekend flag and time band."""
    source_cols = (
        "vendorid",
        PICKUP,
        DROPOFF,
        *ROUTE_KEYS,
        "trip_distance",
        "total_amount",
    )
    derived_cols = (
        "duration_minutes",
        "pickup_date",
        "pickup_hour",
        "weekday",
        "is_weekend",
        "time_band",
    )
    return filter_valid_trips(read_trips(spark, input_base, ZONE)).select(
        *source_cols, *derived_cols
    )
