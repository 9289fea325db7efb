"""Demand patterns across the week, across years and across all possible trip windows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    min_by,
    month,
    percentile,
    struct,
    unix_date,
    zeroifnull,
)

from cabledger.functions.clock import day_of_month, hour_of, weekday_name, weekend_flag
from cabledger.operators.frames import union_by_name, union_years
from cabledger.operators.trips import (
    overall_speed_kmh,
    filter_by_pickup_time,
    filter_valid_trips,
)
from cabledger.operators.zones import count_trips_by
from cabledger.settings import WINDOW_CYCLE, TripWindow
from cabledger.sources.layouts import COORD, PICKUP, ZONE
from cabledger.sources.tables import create_small_df, read_trips, read_years

# Sentinel day for the coordinate layout's counts, since its windows are not filtered by day.
_ANY_DAY = 0


def compute_load_by_hour_of_week(trips: DataFrame, year: int) -> DataFrame:
    """Compute average and peak demand per weekday and hour. Days without trips count as zero in the average."""
    hourly_totals = (
        filter_valid_trips(filter_by_pickup_time(trips, year))
        .groupBy("pickup_date", "pickup_hour")
        .agg(count("*").alias("day_trips"), F.sum("total_amount").alias("revenue"))
    )
    weekday_occurrences = lit(_count_weekdays(year))[F.min(F.weekday("pickup_date"))]
    return hourly_totals.groupBy(
        weekday_name("pickup_date").alias("weekday"),
        "pickup_hour",
        weekend_flag("pickup_date").alias("is_weekend"),
    ).agg(
        F.sum("day_trips").alias("trips"),
        (F.sum("day_trips") / weekday_occurrences).alias("trips_per_day"),
        min_by("pickup_date", struct(-col("day_trips"), "pickup_date")).alias(
            "peak_date"
        ),
        F.max("day_trips").alias("peak_trips"),
        (F.sum("revenue") / F.sum("day_trips")).alias("avg_total_amount"),
    )


def _count_weekdays(year: int) -> list[int]:
    """Count the occurrences of each day of the week in ``year``, starting with Monday."""
    ordinals = range(date(year, 1, 1).toordinal(), date(year + 1, 1, 1).toordinal())
    counts = Counter(date.fromordinal(ordinal).weekday() for ordinal in ordinals)
    return [counts[weekday] for weekday in range(7)]


def find_surge_days(
    trips: DataFrame, year: int, min_ratio: float = 1.5, weeks: int = 4
) -> DataFrame:
    """Return the days of ``year`` with at least ``min_ratio`` times their baseline trips, and their peak hour.

    The baseline, ``usual_trips``, is the rolling median for the same weekday within +/- ``weeks`` weeks,
    which tracks seasonality and is robust to other surges. Days with no trips are excluded as missing data.
    An excess within four Poisson standard deviations is treated as noise.
    """
    hourly_counts = count_trips_by(
        filter_valid_trips(filter_by_pickup_time(trips, year)),
        "pickup_date",
        "pickup_hour",
    )
    daily_counts = hourly_counts.groupBy(
        "pickup_date", weekday_name("pickup_date").alias("weekday")
    ).agg(
        F.sum("trips").alias("trips"),
        min_by("pickup_hour", struct(-col("trips"), "pickup_hour")).alias("peak_hour"),
    )
    baseline_window = (
        Window.partitionBy("weekday")
        .orderBy(unix_date("pickup_date"))
        .rangeBetween(-7 * weeks, 7 * weeks)
    )
    with_baseline = daily_counts.withColumn(
        "usual_trips", percentile("trips", 0.5).over(baseline_window)
    ).selectExpr(
        "pickup_date",
        "weekday",
        "trips",
        "usual_trips",
        "trips / usual_trips AS surge_ratio",
        "peak_hour",
    )
    return with_baseline.filter(col("surge_ratio") >= min_ratio).filter(
        "trips - usual_trips > 4 * sqrt(usual_trips)"
    )


def compare_years(trips_by_year: Mapping[int, DataFrame]) -> DataFrame:
    """Compare trip count, average total and speed between two years, per month and time band."""
    earlier, later = sorted(trips_by_year)
    valid_trips = union_years(
        {
            year: filter_valid_trips(filter_by_pickup_time(trips, year))
            for year, trips in trips_by_year.items()
        }
    )
    pivoted = valid_trips.groupBy(
        month("pickup_date").alias("month_no"), "time_band"
    ).pivot("data_year", [earlier, later])
    metrics = pivoted.agg(
        count(lit(1)).alias("trips"),
        avg("total_amount").alias("avg_total"),
        overall_speed_kmh().alias("speed_kmh"),
    )
    return metrics.selectExpr(
        "month_no",
        "time_band",
        *(f"zeroifnull(`{year}_trips`) AS trips_{year}" for year in (earlier, later)),
        f"try_divide(trips_{later}, trips_{earlier}) AS trips_ratio",
        *(
            f"`{year}_{name}` AS {name}_{year}"
            for name in ("avg_total", "speed_kmh")
            for year in (earlier, later)
        ),
    )


def count_rows_per_window(coord_trips: DataFrame, zone_trips: DataFrame) -> DataFrame:
    """Count the rows that each distinct trip window would select from each layout.

    Each table is aggregated once by hour, or by day and hour, and the slot counts are summed per window.
    """
    slots = []
    for window_number in range(WINDOW_CYCLE):
        window = TripWindow.from_number(window_number)
        window_key = (window_number, window.hours[0], window.days[0])
        slots += [
            (*window_key, hour, day)
            for hour in window.hours
            for day in (_ANY_DAY, *window.days)
        ]
    schema = "window_number int, start_hour int, start_day int, hour int, day int"
    counts = union_by_name(
        filter_by_pickup_time(trips, year)
        .groupBy(hour_of(PICKUP).alias("hour"), day.alias("day"))
        .agg(count("*").alias(f"rows_{year}"))
        for trips, year, day in (
            (coord_trips, COORD.year, lit(_ANY_DAY)),
            (zone_trips, ZONE.year, day_of_month(PICKUP)),
        )
    )
    return (
        create_small_df(zone_trips.sparkSession, slots, schema)
        .join(counts, ["hour", "day"], "left")
        .groupBy("window_number", "start_hour", "start_day")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in counts.columns[2:]))
    )


def weekday_hour_load(spark: SparkSession, input_base: str) -> DataFrame:
    """Report average and peak demand for each hour of the week in 2024, for shift planning."""
    return compute_load_by_hour_of_week(read_trips(spark, input_base, ZONE), ZONE.year)


def demand_surges(spark: SparkSession, input_base: str) -> DataFrame:
    """Report the days in 2024 with demand well above their weekday and seasonal baseline."""
    return find_surge_days(read_trips(spark, input_base, ZONE), ZONE.year)


def year_comparison(spark: SparkSession, input_base: str) -> DataFrame:
    """Compare demand, price and speed between 2015 and 2024 by month and time band."""
    return compare_years(read_years(spark, input_base))


def window_sweep(spark: SparkSession, input_base: str) -> DataFrame:
    """Report row counts for every possible window of hours and days, to help choose one."""
    return count_rows_per_window(
        read_trips(spark, input_base, COORD), read_trips(spark, input_base, ZONE)
    )
