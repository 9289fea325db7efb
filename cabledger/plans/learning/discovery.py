"""Unsupervised learning: pickup hotspot clustering and trip anomaly detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, log, signum, struct, when

from cabledger.functions.geo import haversine_km, in_bounding_box
from cabledger.operators.clustering import PlanarProjection, kmeans
from cabledger.operators.frames import with_column_evaluated_once
from cabledger.operators.outliers import fit_robust_gaussian
from cabledger.operators.trips import with_motion_metrics
from cabledger.settings import CITY_BOUNDS, MIN_STRAIGHT_KM
from cabledger.sources.layouts import COORD, COORDINATES, DROPOFF, PICKUP
from cabledger.sources.tables import read_trips

CITY_PROJECTION = PlanarProjection(km_per_latitude=111.2, km_per_longitude=84.3)

# Feature name -> (source column, scale below which differences are negligible).
_ANOMALY_FEATURES = {
    "distance": ("trip_distance", 0.2),
    "duration": ("duration_minutes", 1.0),
    "detour": ("detour_ratio", 0.2),
    "fare": ("fare_amount", 1.0),
}
_NULL_SCORE_EXPRS = (
    "double(NULL) AS score",
    "0 AS features_used",
    "string(NULL) AS oddest_feature",
)


def find_hotspots(trips: DataFrame, k: int = 20) -> DataFrame:
    """Cluster pickups within the city bounds with k-means and return the ``k`` centroids."""
    pickups = trips.filter(in_bounding_box(CITY_BOUNDS, "pickup")).select(
        "pickup_latitude", "pickup_longitude"
    )
    clusters = kmeans(pickups.toDF("latitude", "longitude"), k, CITY_PROJECTION)
    return clusters.toDF(
        "hotspot_no", "centre_latitude", "centre_longitude", "trips", "squared_km"
    )


def score_trip_anomalies(trips: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Compute a multivariate ``anomaly_score`` for each trip from its distance, duration, detour and fare.

    Typical trips score about 0 +/- 1, and ``is_anomaly`` flags scores above ``threshold``.
    ``oddest_aspect`` names the feature least consistent with the others. Trips are scored on their
    non-null features; the detour is null without usable coordinates.
    """
    is_in_bounds = in_bounding_box(CITY_BOUNDS, "pickup") & in_bounding_box(
        CITY_BOUNDS, "dropoff"
    )
    straight_km = when(is_in_bounds, haversine_km(*map(col, COORDINATES)))
    detour_ratio = when(
        col("straight_km") > MIN_STRAIGHT_KM, expr("trip_distance_km / straight_km")
    )
    with_metrics = with_column_evaluated_once(
        with_motion_metrics(trips).withColumn("straight_km", straight_km),
        "detour_ratio",
        detour_ratio,
    )
    output_cols = [
        "vendorid",
        PICKUP,
        DROPOFF,
        *(column for column, _ in _ANOMALY_FEATURES.values()),
    ]
    scaled_features = struct(
        *(
            _log_scale(column, scale).alias(name)
            for name, (column, scale) in _ANOMALY_FEATURES.items()
        )
    )
    features = with_column_evaluated_once(
        with_metrics, "scaled", scaled_features
    ).select(*output_cols, "scaled.*")

    model = fit_robust_gaussian(
        features.filter(least(*_ANOMALY_FEATURES) > 0),
        list(_ANOMALY_FEATURES),
        resolution=1 / 16,
    )
    scored = (
        model.score(features) if model else features.selectExpr("*", *_NULL_SCORE_EXPRS)
    )
    return scored.select(
        *output_cols,
        col("features_used").alias("aspects_used"),
        col("score").alias("anomaly_score"),
        (col("score") > threshold).alias("is_anomaly"),
        col("oddest_feature").alias("oddest_aspect"),
    )


def _log_scale(column: str, scale: float) -> Column:
    """Apply a signed log transform, which also handles zero and negative values from faulty meters."""
    return signum(column) * log(F.abs(column) / scale + 1)


def pickup_hotspots(spark: SparkSession, input_base: str) -> DataFrame:
    """Find 20 pickup hotspots in the 2015 data, which has coordinates but no zones."""
    return find_hotspots(read_trips(spark, input_base, COORD))


def trip_anomaly_scores(spark: SparkSession, input_base: str) -> DataFrame:
    """Score every 2015 trip for anomalous combinations of distance, duration, detour and fare."""
    return score_trip_anomalies(read_trips(spark, input_base, COORD))
