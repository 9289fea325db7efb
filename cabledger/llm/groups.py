"""Skew-resistant joins, deduplication and row numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from cabledger.operators.frames import unique_column_name
from cabledger.operators.joins import skew_safe_join
from cabledger.sources.workspace import checkpointed

ROWS_PER_SALT = 128
# Caps the broadcast list of hot keys. A key cut off by this limit has at most 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 100_000
# Salts are hash-partitioned, so several per task are needed to balance the load.
_SALTS_PER_TASK = 8
# monotonically_increasing_id() stores the row index within a partition in this many low bits.
_ROW_ID_BITS = 33


def salted_group_join(
    df: DataFrame,
    groups: DataFrame,
    key: str,
    sizes: DataFrame,
    how: str = "inner",
    spread_by: str = "doc_id",
) -> DataFrame:
    """Join ``df`` to ``groups`` on ``key``, salting hot keys to distribute them across tasks.

    ``sizes`` provides ``n_rows`` per ``key``; it affects only the salting, never the result.
    Rows are salted by their ``spread_by`` column, and each group is replicated once per salt.
    """
    key_hash_col, n_salts_col, salt_col = (
        unique_column_name(df, prefix) for prefix in ("_key_hash", "_salts", "_salt")
    )
    max_salts = _SALTS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    largest_groups = (
        sizes.filter(col("n_rows") > ROWS_PER_SALT)
        .orderBy(desc("n_rows"), key)
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = largest_groups.groupBy(xxhash64(key).alias(key_hash_col)).agg(
        least(ceil(F.max("n_rows") / ROWS_PER_SALT), lit(max_salts)).alias(n_salts_col)
    )

    def add_salt(side: DataFrame, salt_expr: Column) -> DataFrame:
        with_salt_counts = side.join(
            broadcast(hot_keys), xxhash64(key) == col(key_hash_col), "left"
        )
        return with_salt_counts.withColumn(salt_col, salt_expr).drop(
            key_hash_col, n_salts_col
        )

    n_salts = coalesce(n_salts_col, lit(1))
    salted_df = add_salt(df, pmod(xxhash64(spread_by), n_salts))
    replicated_groups = add_salt(groups, explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(replicated_groups, [key, salt_col], how).drop(salt_col)


def group_sizes(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(count("*").alias("n_rows"))


def deduplicate_wide_rows(df: DataFrame, key: str) -> DataFrame:
    """Compute ``df.distinct()`` for wide rows with a mostly unique ``key``, shuffling only the key where it is unique."""
    duplicate_keys = checkpointed(group_sizes(df, key).filter("n_rows > 1").select(key))
    if duplicate_keys.isEmpty():
        return df
    deduplicated_df = checkpointed(
        skew_safe_join(df, duplicate_keys, [key], "left_semi").distinct()
    )
    return skew_safe_join(df, duplicate_keys, [key], "left_anti").union(deduplicated_df)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a zero-based global row number ordered by ``order_by``, using a range sort and per-partition offsets."""
    row_id_col, partition_col, offset_col = (
        unique_column_name(df, prefix) for prefix in ("_local", "_part", "_before")
    )
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = checkpointed(
        sorted_df.withColumn(row_id_col, monotonically_increasing_id())
    )
    indexed_df = indexed_df.withColumn(
        partition_col, shiftright(row_id_col, _ROW_ID_BITS)
    )
    # There is one row per partition, which keeps both the window and the broadcast small.
    n_preceding_rows = F.sum("n_rows").over(Window.orderBy(partition_col)) - col(
        "n_rows"
    )
    offsets = group_sizes(indexed_df, partition_col).select(
        partition_col, n_preceding_rows.alias(offset_col)
    )
    row_number = col(offset_col) + col(row_id_col) % (1 << _ROW_ID_BITS)
    return (
        indexed_df.join(broadcast(offsets), partition_col)
        .withColumn(output_col, row_number)
        .drop(row_id_col, partition_col, offset_col)
    )
