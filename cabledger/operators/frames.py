"""Helpers for combining and reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, inline, lit, struct


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_years(
    dfs_by_year: Mapping[int, DataFrame],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Apply ``transform`` to each year's DataFrame and union the results, with ``data_year`` as the first column."""
    return union_by_name(
        transform(df).select(lit(year).alias("data_year"), "*")
        for year, df in dfs_by_year.items()
    )


def unpivot_groups(
    label_col: str, groups: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Return a generator column that emits one row per group: its name in ``label_col``, then its values."""
    structs = (
        struct(
            lit(name).alias(label_col),
            *(value.alias(key) for key, value in values.items()),
        )
        for name, values in groups.items()
    )
    return inline(array(*structs))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of downstream filters.

    Catalyst inlines a regular column's expression into every filter that references it. It cannot
    inline through a generator, so exploding a single-element array acts as an optimisation barrier.
    """
    return df.withColumn(name, expr).withColumn(name, explode(array(name)))
