"""Trip filters and derived columns shared by the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, try_divide

from cabledger.functions import clock
from cabledger.functions.geo import KM_PER_MILE, DistanceFunction, haversine_km
from cabledger.operators.frames import with_column_evaluated_once
from cabledger.operators.validation import (
    billing_rules,
    location_rules,
    filter_by_rules,
)
from cabledger.settings import (
    CITY_BOUNDS,
    CONGESTION_RULE,
    MIN_STRAIGHT_KM,
    BoundingBox,
    CongestionRule,
)
from cabledger.sources.layouts import COORDINATES, DROPOFF, PICKUP, Layout


def filter_by_pickup_time(
    trips: DataFrame,
    year: int | None = None,
    hours: Sequence[int] | None = None,
    days: Sequence[int] | None = None,
) -> DataFrame:
    """Filter trips by pickup year, hour of day and day of month. None disables that filter."""
    if year is not None:
        trips = trips.filter(clock.in_year(PICKUP, year))
    if hours is not None:
        trips = trips.filter(clock.hour_of(PICKUP).isin(list(hours)))
    if days is not None:
        trips = trips.filter(clock.day_of_month(PICKUP).isin(list(days)))
    return trips


def with_motion_metrics(trips: DataFrame) -> DataFrame:
    """Add duration in seconds and minutes, distance in km and speed in km/h."""
    with_base_metrics = trips.withColumns(
        {
            "duration_seconds": clock.seconds_between(PICKUP, DROPOFF),
            "trip_distance_km": col("trip_distance") * KM_PER_MILE,
        }
    )
    return with_base_metrics.withColumns(
        {
            "duration_minutes": expr("duration_seconds / 60"),
            "speed_kmh": expr("try_divide(trip_distance_km, duration_seconds / 3600)"),
        }
    )


def with_calendar_features(trips: DataFrame) -> DataFrame:
    """Add the date, hour, weekday, weekend flag and time band of the pickup."""
    with_date_and_hour = trips.withColumns(
        {"pickup_date": clock.date_of(PICKUP), "pickup_hour": clock.hour_of(PICKUP)}
    )
    return with_date_and_hour.withColumns(
        {
            "weekday": clock.weekday_name("pickup_date"),
            "is_weekend": clock.weekend_flag("pickup_date"),
            "time_band": clock.time_band("pickup_hour"),
        }
    )


def with_window_keys(trips: DataFrame, layout: Layout) -> DataFrame:
    """Add the columns listed in ``layout.window_keys``."""
    key_exprs = {
        "pickup_hour": clock.hour_of(PICKUP),
        "pickup_day": clock.day_of_month(PICKUP),
    }
    return trips.withColumns({key: key_exprs[key] for key in layout.window_keys})


def filter_valid_trips(trips: DataFrame) -> DataFrame:
    """Keep trips with a positive duration, distance and total, and add motion and calendar columns."""
    return with_calendar_features(
        with_motion_metrics(filter_by_rules(trips, billing_rules()))
    )


def filter_routed_trips(trips: DataFrame) -> DataFrame:
    """Keep valid trips with non-null pickup and dropoff zone IDs."""
    return filter_valid_trips(
        trips.filter("pulocationid IS NOT NULL AND dolocationid IS NOT NULL")
    )


def filter_paid_trips(trips: DataFrame) -> DataFrame:
    """Keep trips with a positive distance and fare. Timestamps are not validated."""
    return trips.filter("trip_distance > 0 AND fare_amount > 0")


def measurable_trips(
    trips: DataFrame,
    distance_fn: DistanceFunction = haversine_km,
    box: BoundingBox = CITY_BOUNDS,
    min_km: float = MIN_STRAIGHT_KM,
    congestion_rule: CongestionRule = CONGESTION_RULE,
) -> DataFrame:
    """Keep trips that pass the location rules for ``box`` and have endpoints more than ``min_km`` apart.

    Adds the motion and calendar columns, ``haversine_km`` (the result of ``distance_fn``), the gap and
    ratio between metered and straight-line distance, minutes per km and a congestion flag.
    """
    in_bounds_trips = with_calendar_features(
        with_motion_metrics(filter_by_rules(trips, location_rules(box)))
    )
    with_distance = with_column_evaluated_once(
        in_bounds_trips, "haversine_km", distance_fn(*map(col, COORDINATES))
    )
    metered_km = col("trip_distance_km")
    straight_km = col("haversine_km")
    is_congested = (col("speed_kmh") < congestion_rule.below_kmh) & (
        metered_km >= congestion_rule.min_km
    )
    return with_distance.filter(straight_km > min_km).withColumns(
        {
            "duration_per_km": col("duration_minutes") / metered_km,
            "distance_gap_km": metered_km - straight_km,
            "detour_ratio": try_divide(metered_km, straight_km),
            "congestion_candidate": is_congested.cast("int"),
        }
    )


def overall_speed_kmh() -> Column:
    """Return an aggregate expression for duration-weighted mean speed: total km divided by total hours."""
    return expr("try_divide(sum(trip_distance_km), sum(duration_seconds) / 3600)")
