"""Data profiling for any table: null counts, ranges and distributions, each computed in one scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    log2,
    map_from_arrays,
    regr_count,
    rint,
    stddev_samp,
    struct,
    when,
)

from cabledger.functions.stats import pearson, percent
from cabledger.operators.frames import unpivot_groups


def null_profile(df: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """Return the row count, null count and null percentage for each ``by`` group and column."""
    non_null_counts = expr(
        f"array({', '.join(f'count(`{name}`)' for name in df.columns)})"
    )
    counts_df = df.groupBy(*by).agg(
        count("*").alias("row_count"), non_null_counts.alias("filled")
    )
    keys = counts_df.columns[:-2]
    column_counts = explode(map_from_arrays(lit(df.columns), "filled")).alias(
        "column_name", "filled"
    )
    null_count = expr("row_count - filled")
    return counts_df.select(*keys, "row_count", column_counts).select(
        *keys,
        "column_name",
        "row_count",
        null_count.alias("null_count"),
        percent(null_count, "row_count").alias("null_pct"),
    )


def describe(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return one row per measure with its count, mean, sample standard deviation, minimum and maximum."""

    def build_stats(value: Column) -> dict[str, Column]:
        return {
            "value_count": count(value),
            "mean_value": avg(value),
            "stddev_value": stddev_samp(value),
            "min_value": F.min(value),
            "max_value": F.max(value),
        }

    return df.select(
        unpivot_groups(
            "measure",
            {name: build_stats(col(name).cast("double")) for name in measures},
        )
    )


def log_histogram(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Count rows per measure and ``bin_no`` b, where 2^b <= value < 2^(b+1).

    Null, negative and zero values have no bin and are counted by their ``kind``.
    """
    value = col("value")
    kind = (
        when(value > 0, "positive")
        .when(value < 0, "negative")
        .when(value == 0, "zero")
        .otherwise("missing")
    )
    # log2 is inexact near a power of two, so compare the value directly with the nearest power.
    nearest_exponent = rint(log2(value))
    bin_no = nearest_exponent.cast("int") - (value < F.pow(2.0, nearest_exponent)).cast(
        "int"
    )
    values_df = df.unpivot([], list(measures), "measure", "value")
    return values_df.groupBy("measure", kind.alias("kind"), bin_no.alias("bin_no")).agg(
        count("*").alias("row_count")
    )


def correlations(df: DataFrame, column_pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over the rows where both values are non-null."""
    pair_stats = (
        struct(
            lit(x).alias("column_x"),
            lit(y).alias("column_y"),
            regr_count(y, x).alias("pair_count"),
            pearson(col(x), col(y)).alias("correlation"),
        )
        for x, y in column_pairs
    )
    return df.select(inline(array(*pair_stats)))
