"""Minimum covariance determinant (MCD) estimates for any number of groups of any size.

The estimate is the mean and scatter matrix of the support set: the fixed fraction of a group's points
whose scatter has the smallest determinant. Concentration steps (C-steps; Rousseeuw and Van Driessen,
1999) find it by repeatedly selecting the points nearest to the current estimate. A small ridge term
keeps every scatter matrix invertible, as in the regularised MCD. A variance floor of 1 applies only to
features that are nearly constant in the support set, whose variance cannot be estimated. Scale each
feature so that a difference of 1 is not anomalous in that case.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    first,
    floor,
    log1p,
    pandas_udf,
    pmod,
    xxhash64,
)

from cabledger.operators.frames import union_by_name
from cabledger.operators.joins import skew_safe_join
from cabledger.sources.workspace import checkpointed

# Approximate sample size per group for the initial estimate. Subsequent C-steps use all points.
START_POINTS = 2000

_RANDOM_STARTS = 4
_RIDGE = 0.15**2
_CONSTANT_VARIANCE = 1e-3
_CONVERGENCE_TOLERANCE = 5e-3
_BINS_PER_LOG_UNIT = 64
_ESTIMATE_SCHEMA = "pool bigint, centre array<double>, scatter array<double>, inverse array<double>, log_det double, settled boolean"


def fit_estimates(
    points: DataFrame, n_features: int, support_fraction: float
) -> DataFrame:
    """Fit the MCD ``centre`` and ``inverse`` covariance of each ``pool``, for use with ``squared_distance``.

    Vectors are deduplicated within each pool, so duplicates cannot dominate the support set. Each C-step
    aggregates moments into narrow distance bins in Spark, so a task sees at most a few hundred rows per pool.
    A pool converges once its determinant stops decreasing; the ridge term bounds the determinant from below.
    ``floored`` flags the nearly constant features whose variance was raised to 1.
    """
    points = checkpointed(points.select("pool", "vector").distinct())
    iterations = [checkpointed(_fit_initial_estimates(points, support_fraction))]
    while not (unconverged := iterations[-1].where(~col("settled"))).isEmpty():
        iterations.append(
            checkpointed(
                _run_concentration_step(
                    points, unconverged, n_features, support_fraction
                )
            )
        )
    # For normally distributed data, the support set underestimates the covariance by this factor.
    consistency_factor = support_fraction / chi_squared_cdf(
        chi_squared_quantile(support_fraction, n_features), n_features + 2
    )

    @pandas_udf("inverse array<double>, floored array<boolean>")
    def invert_covariances(centres: pd.Series, scatters: pd.Series) -> pd.DataFrame:
        covariances = (
            consistency_factor * scatter.reshape(n_features, -1) for scatter in scatters
        )
        return pd.DataFrame(
            map(_floored_inverse, centres, covariances), columns=["inverse", "floored"]
        )

    fitted = (
        union_by_name(iterations)
        .where("settled")
        .withColumn("spread", invert_covariances("centre", "scatter"))
    )
    return checkpointed(fitted.select("pool", "centre", "spread.*"))


def squared_distance(n_features: int) -> Column:
    """Return the squared Mahalanobis distance of ``vector`` from ``centre``, using the flattened matrix ``inverse``."""
    terms = (
        f"{1 + (i != j)} * inverse[{i * n_features + j}] * (vector[{i}] - centre[{i}]) * (vector[{j}] - centre[{j}])"
        for i, j in combinations_with_replacement(range(n_features), 2)
    )
    return F.abs(expr(" + ".join(terms)))


def chi_squared_cdf(value: float, dof: int) -> float:
    """Compute the chi-squared CDF using the series expansion of the lower incomplete gamma function."""
    shape, half_value = dof / 2, value / 2
    log_terms = (
        (shape + n) * math.log(half_value) - half_value - math.lgamma(shape + n + 1)
        for n in range(100 + int(value))
    )
    return sum(map(math.exp, log_terms))


def chi_squared_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_squared_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _fit_initial_estimates(points: DataFrame, support_fraction: float) -> DataFrame:
    """Pick the best of several initialisations on a hash sample of each pool; final if the sample is the whole pool."""

    def fit_sample(sample: pd.DataFrame) -> pd.DataFrame:
        vectors = np.unique(np.stack(sample["vector"]), axis=0)
        centres = [
            np.median(vectors, axis=0),
            *np.random.default_rng(0).choice(vectors, _RANDOM_STARTS),
        ]
        candidates = [
            _fit_local_mcd(vectors, centre, math.ceil(support_fraction * len(vectors)))
            for centre in centres
        ]
        centre, scatter = min(
            candidates, key=lambda candidate: _regularised_log_det(candidate[1])
        )
        return _build_estimate_row(
            sample["pool"].iloc[0],
            centre,
            scatter,
            settled=len(sample) == sample["n_rows"].iloc[0],
        )

    pool_stats = points.groupBy("pool").agg(
        count("*").alias("n_rows"), F.min(xxhash64("vector")).alias("least")
    )
    is_sampled = (pmod(xxhash64("vector"), col("n_rows")) < START_POINTS) | (
        xxhash64("vector") == col("least")
    )
    return (
        skew_safe_join(points, pool_stats, ["pool"])
        .where(is_sampled)
        .groupBy("pool")
        .applyInPandas(fit_sample, _ESTIMATE_SCHEMA)
    )


def _fit_local_mcd(
    vectors: np.ndarray, centre: np.ndarray, support_size: int
) -> tuple[np.ndarray, np.ndarray]:
    scatter = np.zeros((len(centre), len(centre)))
    log_det = math.inf
    while True:
        centred = vectors - centre
        support = vectors[
            np.argsort(
                (centred @ _regularised_inverse(scatter) * centred).sum(axis=1),
                kind="stable",
            )[:support_size]
        ]
        centre = support.mean(axis=0)
        scatter = (support - centre).T @ (support - centre) / support_size
        prev_log_det = log_det
        log_det = _regularised_log_det(scatter)
        if log_det >= prev_log_det - 1e-9:
            return centre, scatter


def _run_concentration_step(
    points: DataFrame, estimates: DataFrame, n_features: int, support_fraction: float
) -> DataFrame:
    """Run one C-step over all points of the pools in ``estimates``."""
    factors = ["1", *(f"vector[{i}]" for i in range(n_features))]
    moments = ", ".join(
        f"sum(double({a} * {b}))" for a, b in combinations_with_replacement(factors, 2)
    )
    distance_bin = floor(log1p(squared_distance(n_features)) * _BINS_PER_LOG_UNIT)
    binned_moments = (
        skew_safe_join(points, estimates, ["pool"])
        .groupBy("pool", distance_bin.alias("shell"))
        .agg(
            expr(f"array({moments})").alias("moments"),
            first("log_det").alias("log_det"),
        )
    )

    def fit_nearest_bins(pool_bins: pd.DataFrame) -> pd.DataFrame:
        sums = np.stack(pool_bins.sort_values("shell")["moments"])
        counts = sums[:, 0]
        support_size = math.ceil(support_fraction * counts.sum())
        bin_weights = np.clip(
            (support_size - (np.cumsum(counts) - counts)) / counts, 0, 1
        )
        means = np.zeros((n_features + 1, n_features + 1))
        means[np.triu_indices_from(means)] = bin_weights @ sums / support_size
        means += np.triu(means, 1).T
        centre = means[0, 1:]
        scatter = means[1:, 1:] - np.outer(centre, centre)
        improvement = pool_bins["log_det"].iloc[0] - _regularised_log_det(scatter)
        return _build_estimate_row(
            pool_bins["pool"].iloc[0],
            centre,
            scatter,
            improvement < _CONVERGENCE_TOLERANCE,
            _regularised_log_det(scatter),
        )

    return binned_moments.groupBy("pool").applyInPandas(
        fit_nearest_bins, _ESTIMATE_SCHEMA
    )


def _build_estimate_row(
    pool: int,
    centre: np.ndarray,
    scatter: np.ndarray,
    settled: bool,
    log_det: float = math.inf,
) -> pd.DataFrame:
    """Build a pool's estimate row. ``log_det`` is the convergence baseline, so only a C-step over all points sets it."""
    return pd.DataFrame(
        [
            (
                pool,
                centre,
                scatter.ravel(),
                _regularised_inverse(scatter).ravel(),
                log_det,
                settled,
            )
        ]
    )


def _floored_inverse(
    centre: np.ndarray, covariance: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    variances = np.diag(covariance)
    # A feature that is mostly 0 in the support set has a mean below its standard deviation, which a few outliers drive.
    is_near_constant = (variances < _CONSTANT_VARIANCE) | (centre**2 < variances)
    added_variance = is_near_constant * np.maximum(1 - _RIDGE - variances, 0)
    return (
        _regularised_inverse(covariance + np.diag(added_variance)).ravel(),
        added_variance > 0,
    )


def _regularised_inverse(scatter: np.ndarray) -> np.ndarray:
    return np.linalg.inv(scatter + _RIDGE * np.eye(len(scatter)))


def _regularised_log_det(scatter: np.ndarray) -> float:
    return np.linalg.slogdet(scatter + _RIDGE * np.eye(len(scatter)))[1]
