"""Distances, areas and grid cells of points given in degrees."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    expr,
    floor,
    lit,
    nanvl,
    pandas_udf,
    radians,
    sin,
    sqrt,
)

from cabledger.settings import BoundingBox

EARTH_RADIUS_KM = 6371.0
KM_PER_MILE = 1.60934
CELLS_PER_DEGREE = 100

# Takes the latitude and longitude of a start, then those of an end, and gives kilometres.
DistanceFunction = Callable[[Column, Column, Column, Column], Column]


def haversine_km(
    lat1: Column,
    lon1: Column,
    lat2: Column,
    lon2: Column,
    radius_km: float = EARTH_RADIUS_KM,
) -> Column:
    """Great-circle distance as a built-in expression; null if a coordinate is."""
    north = F.pow(sin(radians(lat2 - lat1) / 2), 2)
    east = F.pow(sin(radians(lon2 - lon1) / 2), 2)
    half_chord = sqrt(F.abs(north + east * (cos(radians(lat1)) * cos(radians(lat2)))))
    # Between opposite points the half chord can come out a hair above 1, where asin is undefined.
    return nanvl(asin(half_chord), lit(np.pi / 2)) * (2 * radius_km)


def make_distance_udf(routine: Callable[..., np.ndarray]) -> DistanceFunction:
    """Make a distance routine of a function over four NumPy arrays.

    The function runs in Python workers on Arrow batches. It never sees a row with a null
    coordinate; such a row's distance is null.
    """

    @pandas_udf("double")
    def distance(
        lat1: pd.Series, lon1: pd.Series, lat2: pd.Series, lon2: pd.Series
    ) -> pd.Series:
        points = np.array([lat1, lon1, lat2, lon2], dtype=float)
        complete = ~np.isnan(points).any(axis=0)
        km = np.full(len(complete), np.nan)
        km[complete] = routine(*points[:, complete])
        return pd.Series(km)

    return distance


def numpy_haversine(radius_km: float = EARTH_RADIUS_KM) -> DistanceFunction:
    """``haversine_km`` computed with NumPy: the model for routines that SQL cannot express."""

    def great_circle(*degrees: np.ndarray) -> np.ndarray:
        lat1, lon1, lat2, lon2 = np.radians(degrees)
        north, east = np.sin([(lat2 - lat1) / 2, (lon2 - lon1) / 2]) ** 2
        half_chord = np.sqrt(np.clip(north + east * np.cos(lat1) * np.cos(lat2), 0, 1))
        return np.arcsin(half_chord) * (2 * radius_km)

    return make_distance_udf(great_circle)


def in_bounding_box(box: BoundingBox, end: str) -> Column:
    """Whether a trip's ``end`` ("pickup" or "dropoff") lies in ``box``."""
    return expr(
        f"{end}_latitude >= {box.south}D AND {end}_latitude <= {box.north}D"
        f" AND {end}_longitude >= {box.west}D AND {end}_longitude <= {box.east}D"
    )


def grid_cell(degrees: str) -> Column:
    """The row or column of the grid that a coordinate falls in; a cell is about a kilometre wide."""
    return floor(col(degrees) * CELLS_PER_DEGREE).cast("int")
