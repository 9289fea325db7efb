"""Sorted partitions that are too large to sort in a single task.

A row takes about ten times as much space in a sort as in a Parquet file. The rows of a large sorted file are
therefore sorted across many tasks and compressed into chunks (packs), so the writer task only sorts the chunks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, octet_length

from cabledger.operators.joins import skew_safe_join
from cabledger.sources.tables import create_small_df
from cabledger.sources.workspace import checkpointed

_ROWS_PER_SORT = 400_000
# Range boundaries fall between packs, so balanced ranges need many packs each.
_PACKS_PER_RANGE = 16


class GroupSize(NamedTuple):
    """A group's row count (``rows``) and target number of range partitions (``ranges``)."""

    rows: int
    ranges: int


def range_partition_by_group(
    df: DataFrame,
    group: str,
    sort_col: str,
    tiebreak_col: str,
    sizes: Mapping[int, GroupSize],
) -> DataFrame:
    """Split each ``group`` into contiguous range partitions of similar byte size, each sorted by ``sort_col``.

    ``sizes`` must have an entry for every value of the integer column ``group``. ``tiebreak_col`` distinguishes
    rows with the same sort key, so even heavily duplicated keys can be split; it is dropped from the result.
    """
    spark = df.sparkSession
    row_count = sum(size.rows for size in sizes.values())
    num_sort_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / _ROWS_PER_SORT)
    )
    sorted_df = (
        df.repartitionByRange(num_sort_tasks, group, sort_col, tiebreak_col)
        .drop(tiebreak_col)
        .sortWithinPartitions(group, sort_col)
    )
    packs_df = checkpointed(
        _packed(sorted_df, group, sizes).withColumn(
            "pack_no", monotonically_increasing_id()
        )
    )
    assigned_df = skew_safe_join(
        packs_df, checkpointed(_assign_range_numbers(packs_df, sizes)), ["pack_no"]
    )
    partitioned_df = assigned_df.repartitionById(
        sum(size.ranges for size in sizes.values()), "range_no"
    )
    return _unpack_rows(partitioned_df.sortWithinPartitions("pack_no"), like=sorted_df)


def _packed(
    sorted_df: DataFrame, group: str, sizes: Mapping[int, GroupSize]
) -> DataFrame:
    """Serialise each chunk of consecutive rows with the same ``group_id`` into a compressed Arrow ``pack``."""
    max_pack_rows = {
        key: math.ceil(size.rows / size.ranges / _PACKS_PER_RANGE)
        for key, size in sizes.items()
    }

    def serialise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in batches:
            keys, starts = np.unique(batch[group].to_numpy(), return_index=True)
            for key, (start, end) in zip(
                keys.tolist(), pairwise([*starts, len(batch)])
            ):
                for pack_start, pack_end in pairwise(
                    [*range(start, end, max_pack_rows[key]), end]
                ):
                    sink = pa.BufferOutputStream()
                    with pa.ipc.new_stream(
                        sink, batch.schema, options=options
                    ) as writer:
                        writer.write_batch(batch[pack_start:pack_end])
                    yield pa.record_batch(
                        {"group_id": [key], "pack": [sink.getvalue().to_pybytes()]}
                    )

    return sorted_df.mapInArrow(serialise_batches, "group_id bigint, pack binary")


def _assign_range_numbers(
    packs_df: DataFrame, sizes: Mapping[int, GroupSize]
) -> DataFrame:
    """Map each ``pack_no`` to a ``range_no`` based on the fraction of its group's bytes that precede it."""
    range_counts = [size.ranges for size in sizes.values()]
    group_ranges = zip(sizes, range_counts, accumulate(range_counts, initial=0))
    groups_df = create_small_df(
        packs_df.sparkSession,
        group_ranges,
        "group_id bigint, ranges int, first_range int",
    )
    pack_sizes_df = packs_df.select(
        "group_id", "pack_no", octet_length("pack").alias("bytes")
    )
    window = Window.partitionBy("group_id")
    relative_offset = (
        F.sum("bytes").over(window.orderBy("pack_no")) - col("bytes")
    ) / F.sum("bytes").over(window)
    range_no = col("first_range") + (relative_offset * col("ranges")).cast("int")
    return skew_safe_join(pack_sizes_df, groups_df, ["group_id"]).select(
        "pack_no", range_no.alias("range_no")
    )


def _unpack_rows(packs_df: DataFrame, like: DataFrame) -> DataFrame:
    def deserialise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcReadOptions(use_threads=False)
        for batch in batches:
            for pack in batch["pack"]:
                yield from pa.ipc.open_stream(pack.as_py(), options=options)

    return packs_df.select("pack").mapInArrow(deserialise_batches, like.schema)
