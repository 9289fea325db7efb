"""Joins between a large, possibly skewed table and a smaller table of unknown size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from cabledger.operators.frames import unique_column_name

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
JOIN_STRATEGIES = ("broadcast", "merge", "shuffle_hash")

# Keys with more than this fraction of the rows are salted across partitions.
_HOT_KEY_SHARE = 0.002
# Approximate per-task limits used to choose the partition count of a shuffle join.
_ROWS_PER_TASK = 500_000
_SIDE_BYTES_PER_TASK = 64 * 1024 * 1024


def fits_broadcast(side: DataFrame) -> bool:
    """Return whether the estimated size of ``side`` is within the broadcast limit."""
    return _estimate_size_bytes(side) <= BROADCAST_LIMIT_BYTES


def with_join_hint(side: DataFrame, strategy: str | None) -> DataFrame:
    """Add a join strategy hint to ``side`` without changing the session configuration.

    None lets Spark choose. Raises ValueError if "broadcast" is requested and ``side`` is too large.
    """
    if strategy is None:
        return side
    if strategy not in JOIN_STRATEGIES:
        raise ValueError(
            f"unknown join strategy {strategy!r}; choose from {JOIN_STRATEGIES}"
        )
    if strategy == "broadcast" and not fits_broadcast(side):
        raise ValueError(
            f"a side of over {BROADCAST_LIMIT_BYTES} bytes is too large to broadcast"
        )
    return side.hint(strategy)


def skew_safe_join(
    df: DataFrame, side: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, without sending all rows of a hot key to one task.

    ``how`` is "inner", "left", "left_semi" or "left_anti". ``side`` is broadcast if it is small enough;
    otherwise the hot keys of ``df`` are salted. ``side`` is evaluated twice, once to estimate its size,
    so checkpoint it if it is expensive to compute.
    """
    side_bytes = _estimate_size_bytes(side)
    if side_bytes <= BROADCAST_LIMIT_BYTES:
        return _null_safe_join(df, broadcast(side), keys, how)
    # Without a hint, Spark may still broadcast the side table: its size estimate ignores rows added by explode.
    return salted_join(
        df,
        side,
        keys,
        how,
        "merge",
        min_tasks=math.ceil(side_bytes / _SIDE_BYTES_PER_TASK),
    )


def salted_join(
    df: DataFrame,
    side: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    strategy: str | None = None,
    spread_by: Sequence[str] = (),
    min_tasks: int = 1,
) -> DataFrame:
    """Detect hot keys in one pass, salt their rows, and join with their ``side`` rows replicated to every salt.

    The salt is the row's target partition id, and the partition count scales with the row count. Spark would
    size partitions by compressed bytes, and so coalesce a hot key's highly compressible rows back together.
    The ``spread_by`` columns also distribute a hot key's rows that come from the same input partition.
    """
    key_hash = xxhash64(*(col(key).try_cast(df.schema[key].dataType) for key in keys))
    observation = Observation()
    hashes_df = df.select(key_hash.alias("key")).observe(
        observation, count("*").alias("rows")
    )
    is_hot = key_hash.isin(hashes_df.freqItems(["key"], _HOT_KEY_SHARE).first()[0])
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = max(
        shuffle_partitions,
        min_tasks,
        math.ceil(observation.get["rows"] / _ROWS_PER_TASK),
    )
    salt_col = unique_column_name(df, "_salt")
    default_salt = pmod(key_hash, lit(num_tasks)).cast("int")
    # Adding the partition id also distributes identical rows, and is stable across task retries.
    hot_salt = (
        pmod(F.hash(*keys, *spread_by), lit(num_tasks)) + spark_partition_id()
    ) % num_tasks
    salted_df = df.withColumn(
        salt_col, when(is_hot, hot_salt).otherwise(default_salt)
    ).repartitionById(num_tasks, salt_col)
    side_salts = when(is_hot, sequence(lit(0), lit(num_tasks - 1))).otherwise(
        array(default_salt)
    )
    replicated_df = side.withColumn(salt_col, explode(side_salts)).repartitionById(
        num_tasks, salt_col
    )
    return _null_safe_join(
        salted_df,
        with_join_hint(replicated_df, strategy),
        [*keys, salt_col],
        how,
        never_null=[salt_col],
    ).drop(salt_col)


def _estimate_size_bytes(side: DataFrame) -> int:
    """Estimate the size of scalar and numeric array columns: eight bytes per value plus string and binary lengths."""
    string_sizes = (
        octet_length(name)
        for name, data_type in side.dtypes
        if data_type in ("string", "binary")
    )
    array_sizes = (
        8 * array_size(name)
        for name, data_type in side.dtypes
        if data_type.startswith("array")
    )
    row_bytes = sum(
        map(zeroifnull, [*string_sizes, *array_sizes]), lit(8 * (len(side.columns) + 1))
    )
    return side.agg(F.sum(row_bytes)).first()[0] or 0


def _null_safe_join(
    df: DataFrame,
    side: DataFrame,
    keys: Sequence[str],
    how: str,
    never_null: Sequence[str] = (),
) -> DataFrame:
    """Join with null-safe equality. ``never_null`` keys use ``=`` to avoid reshuffling inputs partitioned by them."""
    side_keys = {key: unique_column_name(df, f"_side_{key}") for key in keys}
    conditions = (
        f"`{key}` {'=' if key in never_null else '<=>'} `{side_key}`"
        for key, side_key in side_keys.items()
    )
    return df.join(
        side.withColumnsRenamed(side_keys), expr(" AND ".join(conditions)), how
    ).drop(*side_keys.values())
