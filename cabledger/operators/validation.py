"""Validation rules that a trip must pass to be included in a report.

A rule set maps each failure reason to the condition that a valid trip satisfies, in evaluation
order. A condition that evaluates to null counts as a failure.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from cabledger.functions.clock import seconds_between
from cabledger.functions.geo import haversine_km, in_bounding_box
from cabledger.settings import CITY_BOUNDS, MIN_STRAIGHT_KM, BoundingBox
from cabledger.sources.layouts import COORDINATES, DROPOFF, PICKUP

Rules = dict[str, Column]

VALID = "valid"


def travel_rules() -> Rules:
    """Return rules requiring non-null timestamps and a positive duration and distance."""
    return {
        "null_time": isnotnull(PICKUP) & isnotnull(DROPOFF),
        "bad_duration": seconds_between(PICKUP, DROPOFF) > 0,
        "bad_distance": col("trip_distance") > 0,
    }


def billing_rules() -> Rules:
    """Extend the travel rules to require a positive total amount."""
    return travel_rules() | {"bad_total": col("total_amount") > 0}


def location_rules(box: BoundingBox = CITY_BOUNDS) -> Rules:
    """Extend the travel rules to require both pickup and dropoff inside ``box``."""
    return travel_rules() | {
        "outside_box": in_bounding_box(box, "pickup") & in_bounding_box(box, "dropoff")
    }


def geometry_rules(
    box: BoundingBox = CITY_BOUNDS, min_km: float = MIN_STRAIGHT_KM
) -> Rules:
    """Extend the location rules to require a straight-line distance greater than ``min_km``."""
    return location_rules(box) | {
        "too_short": haversine_km(*map(col, COORDINATES)) > min_km
    }


def filter_by_rules(trips: DataFrame, rules: Rules) -> DataFrame:
    return trips.filter(reduce(operator.and_, rules.values()))


def first_failed_rule(rules: Rules) -> Column:
    """Return the name of the first rule a trip fails, or "valid" if it passes them all."""
    failure_reasons = (
        when(condition, None).otherwise(reason) for reason, condition in rules.items()
    )
    return coalesce(*failure_reasons, lit(VALID))
