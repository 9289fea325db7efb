"""Multivariate outlier detection using Mahalanobis distance from a robustly fitted Gaussian."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, rint

from cabledger.operators.frames import with_column_evaluated_once
from cabledger.sources.workspace import checkpointed


@dataclass(frozen=True)
class Gaussian:
    """The mean and covariance of a small set of numeric feature columns."""

    features: tuple[str, ...]
    mean: np.ndarray
    covariance: np.ndarray

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score``, ``features_used`` and ``oddest_feature``, the most anomalous feature given the others.

        Each row is scored on its non-null features. Its squared distance is transformed to a standard
        normal scale (Wilson and Hilferty, 1931), so scores are comparable across feature counts.
        """
        distances_df = self._with_distance(df)
        mean_square = "try_divide(_squared_distance, features_used)"
        variance = "try_divide(2, 9 * features_used)"
        score = expr(f"(cbrt({mean_square}) - 1 + {variance}) / sqrt({variance})")
        residual_to_feature = {
            f"_surprise_{i}": name for i, name in enumerate(self.features)
        }
        cases = " ".join(
            f"WHEN {residual_col} THEN '{name}'"
            for residual_col, name in residual_to_feature.items()
        )
        top_feature_sql = f"CASE greatest(0D, {', '.join(residual_to_feature)}) {cases} END AS oddest_feature"
        return with_column_evaluated_once(distances_df, "score", score).selectExpr(
            *df.columns, "score", "features_used", top_feature_sql
        )

    def _with_distance(self, df: DataFrame) -> DataFrame:
        """Add ``features_used``, the squared Mahalanobis distance, and each feature's squared standardised residual.

        Given offsets x from the mean and precision matrix P, the weighted offsets (``_pull_*``) are Px and the
        squared distance is x'Px. A feature's squared residual (``_surprise_*``) is the part of that squared
        distance not explained by the other features.
        """
        dims = range(len(self.features))
        offset_cols = [f"_offset_{i}" for i in dims]
        weighted_cols = [f"_pull_{i}" for i in dims]
        precision = self._precision_sql()
        bitmask_sql = " + ".join(
            f"if({name} IS NULL, 0, {1 << i})" for i, name in enumerate(self.features)
        )
        centred_df = df.selectExpr(
            "*",
            f"{bitmask_sql} AS _pattern",
            *(
                f"zeroifnull({self.features[i]} - ({self.mean[i]}D)) AS {offset_cols[i]}"
                for i in dims
            ),
        )
        weighted_df = centred_df.selectExpr(
            "*",
            *(
                f"{_dot_product_sql(precision[i], offset_cols)} AS {weighted_cols[i]}"
                for i in dims
            ),
        )
        return weighted_df.selectExpr(
            "*",
            "bit_count(_pattern) AS features_used",
            f"{_dot_product_sql(weighted_cols, offset_cols)} AS _squared_distance",
            *(
                f"try_divide({weighted_cols[i]} * {weighted_cols[i]}, {precision[i][i]}) AS _surprise_{i}"
                for i in dims
            ),
        )

    def _precision_sql(self) -> list[list[str]]:
        """Return SQL for each entry of the inverse covariance of the features in the ``_pattern`` bitmask."""
        dims = range(len(self.features))
        precision_by_mask = np.zeros((1 << len(dims), len(dims), len(dims)))
        for bitmask, precision in enumerate(precision_by_mask):
            present = [dim for dim in dims if bitmask >> dim & 1]
            precision[np.ix_(present, present)] = np.linalg.inv(
                self.covariance[np.ix_(present, present)]
            )
        return [
            [f"{_array_sql(precision_by_mask[:, i, j])}[_pattern]" for j in dims]
            for i in dims
        ]


def _dot_product_sql(left: Sequence[str], right: Sequence[str]) -> str:
    return " + ".join(f"{a} * {b}" for a, b in zip(left, right))


def _array_sql(values: np.ndarray) -> str:
    return f"array({', '.join(f'{value}D' for value in values)})"


def fit_robust_gaussian(
    df: DataFrame,
    features: Sequence[str],
    resolution: float,
    max_score: float = 3.0,
    num_refits: int = 2,
) -> Gaussian | None:
    """Fit a Gaussian to the rows with no missing features, or return None if there are no such rows.

    The model is refitted without the rows scoring above ``max_score`` to prevent outlier masking.
    A single scan counts rows on a grid of the given ``resolution``, and every fit reuses those counts.
    """
    quantised_cols = (
        (rint(col(name) / resolution) * resolution).alias(name) for name in features
    )
    cells_df = checkpointed(
        df.dropna(subset=list(features))
        .groupBy(*quantised_cols)
        .agg(count("*").alias("rows"))
    )
    model = _fit_gaussian(cells_df, features, resolution)
    for _ in range(num_refits if model else 0):
        model = (
            _fit_gaussian(
                model.score(cells_df).filter(col("score") <= max_score),
                features,
                resolution,
            )
            or model
        )
    return model


def _fit_gaussian(
    cells_df: DataFrame, features: Sequence[str], resolution: float
) -> Gaussian | None:
    moment_terms = [*features, *(f"{a} * {b}" for a in features for b in features)]
    moments = cells_df.selectExpr(
        *(f"sum(rows * {term}) / sum(rows)" for term in moment_terms)
    ).first()
    if moments[0] is None:
        return None
    num_dims = len(features)
    mean = np.array(moments[:num_dims])
    second_moments = np.reshape(moments[num_dims:], (num_dims, num_dims))
    # Adding the within-cell variance also keeps the covariance invertible for constant or collinear features.
    within_cell_variance = np.eye(num_dims) * resolution**2 / 12
    return Gaussian(
        tuple(features),
        mean,
        second_moments - np.outer(mean, mean) + within_cell_variance,
    )
