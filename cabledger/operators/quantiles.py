"""Exact quantiles of groups that are too large for one task.

The p-quantile of n values is the value at ascending rank ceil(p * n), with no interpolation.
Spark's built-in percentile functions merge buffers from every input task in a single task per
group. This module first counts rows per distinct value, which distributes each group across all tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    isnotnull,
    lit,
    log,
    rint,
    signum,
    when,
)

from cabledger.operators.frames import unpivot_groups, union_by_name
from cabledger.operators.joins import skew_safe_join
from cabledger.sources.workspace import checkpointed

MEDIAN = Fraction(1, 2)
P10, P90 = Fraction(1, 10), Fraction(9, 10)
LOWER_QUARTILE = Fraction(1, 4)
UPPER_QUARTILE = Fraction(3, 4)

_BINS_PER_LOG_UNIT = 64
_BINS_PER_REFINEMENT = 1024


def with_ranks(counts_df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add ``group_rows`` (the group's row count) and ``last_rank`` (its cumulative row count through each value).

    ``counts_df`` has one row per group and value, with the count in ``rows``. Each group's distinct
    values are sorted in one task, which suits discrete values such as seconds or cents.
    """
    window = Window.partitionBy(*keys).orderBy(value_col)
    return counts_df.withColumns(
        {
            "last_rank": F.sum("rows").over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "group_rows": F.sum("rows").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )


def quantile_at(value_col: str, fraction: Fraction) -> Column:
    """Return an aggregate expression for the quantile at ``fraction`` over a group of ``with_ranks`` output."""
    return F.min(when(col("last_rank") >= _rank_at(fraction), col(value_col)))


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Mapping[str, Fraction],
    sums: Sequence[str] = (),
    sort_limit: int = 1_000_000,
) -> DataFrame:
    """Return one row per group with ``group_rows``, the totals of ``sums`` and a column for each of ``fractions``.

    Intended for finite, possibly high-cardinality values. The first scan builds a histogram and finds the
    bin containing each target rank. The second filters to the values in those bins, which are rebinned
    until at most ``sort_limit`` values remain to be sorted for any quantile.
    """
    counts_df = df.filter(isnotnull(value_col)).select(
        *keys, value_col, *sums, lit(1).alias("rows")
    )
    log_bin = rint(signum(value_col) * log(F.abs(value_col) + 1) * _BINS_PER_LOG_UNIT)
    totals = {name: F.sum(name).over(Window.partitionBy(*keys)) for name in sums}
    histogram_df = _build_ranked_histogram(
        counts_df, keys, value_col, log_bin, sums
    ).withColumns(totals)
    target_ranks = unpivot_groups(
        "quantile",
        {name: {"rank": _rank_at(fraction)} for name, fraction in fractions.items()},
    )
    bins_df = checkpointed(
        _filter_containing_rank(histogram_df.select("*", target_ranks))
    )

    quantiles_df = _search_bins(
        counts_df.drop(*sums), bins_df, keys, value_col, sort_limit
    )
    return (
        union_by_name([bins_df.select(*keys, "group_rows", *sums), quantiles_df])
        .groupBy(*keys)
        .agg(
            *(F.max(name).alias(name) for name in ("group_rows", *sums)),
            *(
                F.max(when(col("quantile") == name, col(value_col))).alias(name)
                for name in fractions
            ),
        )
    )


def _search_bins(
    counts_df: DataFrame,
    bins_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    sort_limit: int,
) -> DataFrame:
    """Find the value for each group and ``quantile``, given its bin and its ``rank`` within that bin."""
    quantile_keys = [*keys, "quantile"]
    search_keys = [*quantile_keys, "rank"]

    def filter_to_bins(
        values_df: DataFrame, bins_df: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        return skew_safe_join(
            values_df, bins_df.select(*search_keys, "low", "high"), join_keys
        ).filter(f"{value_col} BETWEEN low AND high")

    candidates_df = (
        filter_to_bins(counts_df, bins_df, keys)
        .groupBy(*search_keys, "low", "high", value_col)
        .agg(F.sum("rows").alias("rows"))
    )
    while not bins_df.filter(f"rows > {sort_limit} AND low < high").isEmpty():
        candidates_df = checkpointed(candidates_df)
        refined_bin = floor(
            expr(f"try_divide({value_col} - low, high - low)") * _BINS_PER_REFINEMENT
        )
        bins_df = checkpointed(
            _filter_containing_rank(
                _build_ranked_histogram(
                    candidates_df, search_keys, value_col, refined_bin
                )
            )
        )
        candidates_df = filter_to_bins(
            candidates_df.select(*quantile_keys, value_col, "rows"),
            bins_df,
            quantile_keys,
        )
    return _filter_containing_rank(
        with_ranks(candidates_df, search_keys, value_col)
    ).select(*quantile_keys, value_col)


def _rank_at(fraction: Fraction) -> Column:
    numerator, denominator = fraction.as_integer_ratio()
    return expr(
        f"greatest((group_rows * {numerator} + {denominator - 1}) DIV {denominator}, 1)"
    )


def _build_ranked_histogram(
    counts_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    bin_no: Column,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Compute the row count, value range and ranks per bin. ``bin_no`` must be non-decreasing in the value."""
    bins_df = counts_df.groupBy(*keys, bin_no.alias("bin_no")).agg(
        F.min(value_col).alias("low"),
        F.max(value_col).alias("high"),
        *(F.sum(name).alias(name) for name in ("rows", *sums)),
    )
    return with_ranks(bins_df, keys, "bin_no")


def _filter_containing_rank(ranked_df: DataFrame) -> DataFrame:
    """Keep the bins or values that contain their target ``rank``, and make that rank relative to their first row."""
    return ranked_df.withColumn("rank", expr("rank - (last_rank - rows)")).filter(
        "rank BETWEEN 1 AND rows"
    )
