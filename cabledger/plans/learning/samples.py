"""Plausibility filters and the train/test split used by the models."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cabledger.functions.clock import day_of_month
from cabledger.sources.layouts import PICKUP

PLAUSIBLE_DURATION = "duration_minutes BETWEEN 1 AND 180"
PLAUSIBLE_DISTANCE = "trip_distance > 0 AND trip_distance <= 100"
PLAUSIBLE_FARE = "fare_amount > 0 AND fare_amount <= 500"
PLAUSIBLE_TIP = "tip_amount >= 0 AND tip_amount <= 100"


def split_by_day(
    trips: DataFrame, last_training_day: int = 24
) -> tuple[DataFrame, DataFrame]:
    """Split trips into training and test sets by day of month, dropping those with a null pickup time.

    Whole days are held out so that duplicate records cannot leak across the split.
    """
    day = day_of_month(PICKUP)
    return trips.filter(day <= last_training_day), trips.filter(day > last_training_day)
