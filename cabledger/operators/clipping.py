"""Sigma clipping for per-group means that are robust to outliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, isnotnull, stddev_pop

from cabledger.operators.joins import skew_safe_join
from cabledger.sources.workspace import checkpointed, reused

# Keep values that lie exactly on a bound, despite floating-point error in the bound.
_TOLERANCE_FACTOR = 1 + 1e-12
# Treat values that differ by less than the mean's rounding error as equal, and guard against variance overflow.
_HAS_USABLE_SPREAD = "high - low > 1e-9 * abs(mean) AND spread < double('inf')"


def sigma_clip(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    sigma: float = 3.0,
    max_passes: int = 5,
) -> DataFrame:
    """Iteratively drop values more than ``sigma`` standard deviations from their group's mean.

    Returns one row per group, with ``all_rows`` and ``raw_mean`` before clipping, and ``kept_rows``,
    ``mean`` and ``high`` after. The retained values always form an interval, so each pass is a range
    filter followed by an aggregation, with no need to flag, rewrite or sort rows.
    """
    group_cols = [*keys, "all_rows", "raw_mean"]
    margin = f"{sigma * _TOLERANCE_FACTOR}D * spread"
    has_outliers = expr(
        f"{_HAS_USABLE_SPREAD} AND (low < mean - {margin} OR high > mean + {margin})"
    )
    with reused(df.select(*keys, value_col).filter(isnotnull(value_col))) as values_df:
        unclipped_df = values_df.groupBy(*keys).agg(*_summary_aggregates(value_col))
        stats_df = checkpointed(
            unclipped_df.selectExpr("*", "kept_rows AS all_rows", "mean AS raw_mean")
        )
        for _ in range(max_passes):
            unconverged_df = stats_df.filter(has_outliers)
            if unconverged_df.isEmpty():
                break
            bounds_df = unconverged_df.selectExpr(
                *group_cols,
                f"greatest(low, mean - {margin}) AS lowest",
                f"least(high, mean + {margin}) AS highest",
            )
            inliers_df = skew_safe_join(values_df, bounds_df, keys).filter(
                f"{value_col} BETWEEN lowest AND highest"
            )
            clipped_df = inliers_df.groupBy(*group_cols).agg(
                *_summary_aggregates(value_col)
            )
            stats_df = checkpointed(
                stats_df.filter(~has_outliers).unionByName(clipped_df)
            )
    return stats_df.select(*keys, "all_rows", "kept_rows", "raw_mean", "mean", "high")


def _summary_aggregates(value_col: str) -> list[Column]:
    return [
        count("*").alias("kept_rows"),
        avg(value_col).alias("mean"),
        stddev_pop(value_col).alias("spread"),
        F.min(value_col).alias("low"),
        F.max(value_col).alias("high"),
    ]
