"""Hourly load forecasting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    expr,
    isnotnull,
    least,
    lit,
    median,
    weekday,
    when,
    zeroifnull,
)

from cabledger.functions.clock import weekend_flag
from cabledger.operators.trips import filter_by_pickup_time, filter_valid_trips
from cabledger.operators.zones import count_trips_by
from cabledger.sources.layouts import ZONE
from cabledger.sources.tables import read_trips
from cabledger.sources.workspace import checkpointed

_HOUR_KEYS = ["pickup_date", "pickup_hour"]

# Shrinkage prior: a deviation based on this many trips is shrunk by half.
_PRIOR_TRIPS = 100
# Half-life of a day's weight, which decays with its distance from the forecast start date.
_HALF_LIFE_DAYS = 7


def forecast_load(trips: DataFrame, start_date: date) -> DataFrame:
    """Return actual and forecast counts of valid trips for each hour from ``start_date`` to year end.

    The forecast is the hour-of-week baseline times a recent-demand factor that decays towards 1
    over the forecast horizon. Only hours of the same year before ``start_date`` are used for fitting.
    """
    counts = count_trips_by(
        filter_valid_trips(filter_by_pickup_time(trips, start_date.year)), *_HOUR_KEYS
    )
    hours = (
        _build_hour_spine(trips.sparkSession, start_date.year)
        .join(counts, _HOUR_KEYS, "left")
        .fillna(0, ["trips"])
    )
    hours = checkpointed(
        hours.withColumn("days_ahead", datediff("pickup_date", lit(start_date)))
    )

    # Treat days before the first trip as missing data rather than zero demand.
    first_trip_offset = hours.filter("trips > 0").agg(F.min("days_ahead")).scalar()
    history = when(
        (col("days_ahead") < 0) & (col("days_ahead") >= first_trip_offset), col("trips")
    )
    profiled = checkpointed(_with_weekly_profile(hours.withColumn("history", history)))

    decay_weight = F.pow(0.5, F.abs("days_ahead") / _HALF_LIFE_DAYS)
    deviation = F.sum(decay_weight * expr("ordinary - usual")) / (
        F.sum(decay_weight * col("usual")) + _PRIOR_TRIPS
    )
    recent_deviation = profiled.filter("history IS NOT NULL").agg(deviation).scalar()
    forecast = coalesce(col("usual") * (1 + recent_deviation * decay_weight), lit(0.0))
    return profiled.filter("days_ahead >= 0").select(
        *_HOUR_KEYS,
        col("trips").alias("actual_trips"),
        forecast.alias("forecast_trips"),
    )


def _build_hour_spine(spark: SparkSession, year: int) -> DataFrame:
    days_in_year = (date(year + 1, 1, 1) - date(year, 1, 1)).days
    return spark.range(days_in_year * 24).selectExpr(
        f"date_add(DATE '{year}-01-01', int(id DIV 24)) AS pickup_date",
        "int(id % 24) AS pickup_hour",
    )


def _with_weekly_profile(hours: DataFrame) -> DataFrame:
    """Add ``ordinary`` (``history`` with outliers capped) and ``usual`` (its hour-of-week baseline).

    Sparse hours of the week are shrunk towards the mean for the same hour and day type (weekday or weekend).
    """
    hour_of_week_window = Window.partitionBy("pickup_hour", weekday("pickup_date"))
    day_type_window = Window.partitionBy("pickup_hour", weekend_flag("pickup_date"))
    outlier_cap = expr("1.25 * median + 3 * sqrt(median + 1)")
    capped_history = when(isnotnull("history"), least("history", outlier_cap))
    pooled_mean = avg("ordinary").over(day_type_window)
    observed = F.sum(zeroifnull("ordinary")).over(hour_of_week_window)
    expected = pooled_mean * count("ordinary").over(hour_of_week_window)
    return (
        hours.repartition("pickup_hour")
        .withColumn("median", median("history").over(hour_of_week_window))
        .withColumn("ordinary", capped_history)
        .withColumn(
            "usual", pooled_mean * (observed + _PRIOR_TRIPS) / (expected + _PRIOR_TRIPS)
        )
    )


def hourly_load_forecast(spark: SparkSession, input_base: str) -> DataFrame:
    """Forecast hourly trip counts for December 2024 from the preceding months, alongside the actuals."""
    return forecast_load(read_trips(spark, input_base, ZONE), date(ZONE.year, 12, 1))
