"""k-means clustering of geographic coordinates."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    desc,
    expr,
    floor,
    greatest,
    least,
    struct,
)

from cabledger.operators.frames import with_column_evaluated_once
from cabledger.sources.tables import create_small_df
from cabledger.sources.workspace import checkpointed

Point = tuple[float, float]

_CLUSTERS_SCHEMA = "cluster_no int, latitude double, longitude double, points bigint, squared_km double"


class PlanarProjection(NamedTuple):
    """A planar approximation of a small geographic area."""

    km_per_latitude: float
    km_per_longitude: float

    def squared_km(self, centre: Point) -> str:
        """Return SQL for the squared distance from the ``latitude`` and ``longitude`` columns to ``centre``."""
        north_km = f"(latitude - ({centre[0]!r}D)) * {self.km_per_latitude}D"
        east_km = f"(longitude - ({centre[1]!r}D)) * {self.km_per_longitude}D"
        return f"pow({north_km}, 2) + pow({east_km}, 2)"

    def squared_gap(self, point_a: Point, point_b: Point) -> float:
        return sum(
            ((a - b) * scale) ** 2 for a, b, scale in zip(point_a, point_b, self)
        )


def kmeans(
    points_df: DataFrame,
    k: int,
    projection: PlanarProjection,
    cell_km: float = 0.1,
    tolerance: float = 0.01,
    max_passes: int = 50,
    seed: int = 0,
) -> DataFrame:
    """Group ``points_df`` (``latitude``, ``longitude``) into at most ``k`` non-empty clusters.

    Returns ``cluster_no`` (numbered south to north), the centre coordinates, the point count
    (``points``) and the sum of squared distances (``squared_km``).

    MLlib is fitted on the weighted centroids of grid cells, whose count depends only on the area.
    Its centres are then evaluated on all points and refined with Lloyd's algorithm until another update
    would reduce the cost by a fraction below ``tolerance``; one pass is usually enough. Raises
    RuntimeError if the centres have not converged after ``max_passes``.
    """
    centres = _init_centres_from_grid(points_df, k, projection, cell_km, seed)
    clusters = (
        _run_lloyd_iterations(points_df, centres, k, projection, tolerance, max_passes)
        if centres
        else {}
    )
    rows = (
        (i, *centre, row.points, row.squared_km)
        for i, (centre, row) in enumerate(sorted(clusters.items()), 1)
    )
    return create_small_df(points_df.sparkSession, rows, _CLUSTERS_SCHEMA)


def _run_lloyd_iterations(
    points_df: DataFrame,
    centres: list[Point],
    k: int,
    projection: PlanarProjection,
    tolerance: float,
    max_passes: int,
) -> dict[Point, Row]:
    """Run Lloyd's algorithm. Each pass runs one aggregation and collects a row per non-empty cluster."""
    for _ in range(max_passes):
        assigned_df = _assign_clusters(points_df, centres, projection)
        clusters = {
            centres[row.cluster]: row
            for row in _summarise_clusters(assigned_df).collect()
        }
        cost = sum(row.squared_km for row in clusters.values())
        cost_reduction = sum(
            row.points * projection.squared_gap(centre, row.mean)
            for centre, row in clusters.items()
        )
        num_empty = k - len(clusters) if cost > 0 else 0
        if not num_empty and cost_reduction <= tolerance * cost:
            return clusters
        centres = _sort_distinct_centres(
            [
                *(row.mean for row in clusters.values()),
                *_find_farthest_points(assigned_df, num_empty),
            ]
        )
    raise RuntimeError(f"k-means has not settled after {max_passes} passes")


def _init_centres_from_grid(
    points_df: DataFrame,
    k: int,
    projection: PlanarProjection,
    cell_km: float,
    seed: int,
) -> list[Point]:
    coords_km = [
        col(axis) * scale for axis, scale in zip(("latitude", "longitude"), projection)
    ]
    cells_df = points_df.groupBy(*(floor(coord / cell_km) for coord in coords_km)).agg(
        array(*map(avg, coords_km)).alias("features"), F.count("*").alias("weight")
    )
    cells_df = checkpointed(
        cells_df.select(array_to_vector(col("features")).alias("features"), "weight")
    )
    # MLlib fails on a single cell, and with at most k cells their centroids are already the optimal centres.
    if len(first_cells := cells_df.take(k + 1)) <= k:
        return _sort_distinct_centres(
            cell.features.toArray() / projection for cell in first_cells
        )
    model = KMeans(k=max(k, 2), weightCol="weight", seed=seed, tol=cell_km).fit(
        cells_df
    )
    return _sort_distinct_centres(
        centre / projection for centre in model.clusterCenters()[:k]
    )


def _sort_distinct_centres(centres: Iterable[Sequence[float]]) -> list[Point]:
    return sorted(
        {(float(latitude), float(longitude)) for latitude, longitude in centres}
    )


def _assign_clusters(
    points_df: DataFrame, centres: Sequence[Point], projection: PlanarProjection
) -> DataFrame:
    """Return each point with its nearest centre's index and squared distance. Ties go to the lowest index."""
    squared_distances = expr(f"array({', '.join(map(projection.squared_km, centres))})")
    return with_column_evaluated_once(points_df, "gaps", squared_distances).selectExpr(
        "latitude",
        "longitude",
        "array_min(gaps) AS squared_km",
        "array_position(gaps, squared_km) - 1 AS cluster",
    )


def _summarise_clusters(assigned_df: DataFrame) -> DataFrame:
    def clamped_mean(axis: str) -> Column:
        """Return the mean clamped to the value range, so identical points average to exactly that point."""
        return least(greatest(avg(axis), F.min(axis)), F.max(axis))

    return assigned_df.groupBy("cluster").agg(
        F.count("*").alias("points"),
        F.sum("squared_km").alias("squared_km"),
        array(clamped_mean("latitude"), clamped_mean("longitude")).alias("mean"),
    )


def _find_farthest_points(assigned_df: DataFrame, count: int) -> list[Row]:
    """Return the farthest point in each of the ``count`` largest-radius clusters, to reseed empty clusters."""
    farthest_point = F.max(struct("squared_km", "latitude", "longitude")).alias("point")
    farthest_df = (
        assigned_df.filter("squared_km > 0")
        .groupBy("cluster")
        .agg(farthest_point)
        .orderBy(desc("point"))
    )
    return farthest_df.select("point.latitude", "point.longitude").take(count)
