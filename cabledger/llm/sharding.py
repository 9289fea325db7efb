"""Bin-pack documents into shards without splitting groups, and write the shards as partitioned Parquet."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    count,
    desc,
    greatest,
    lit,
    md5,
    octet_length,
    pmod,
    to_json,
    unhex,
    xxhash64,
)

from cabledger.llm.batches import text_or_empty
from cabledger.llm.bin_packing import best_fit_decreasing, pack_into
from cabledger.llm.groups import with_global_row_number
from cabledger.operators.frames import unique_column_name
from cabledger.operators.joins import skew_safe_join
from cabledger.sources.workspace import checkpointed

ID_BYTES = 8

# Approximate per-row write overhead, expressed in bytes.
_ROW_COST = 1024


def document_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null) plus the size of an id."""
    return octet_length(text_or_empty()).cast("long") + ID_BYTES


def assign_shards(
    docs: DataFrame,
    *,
    capacity: int | None = None,
    n_shards: int | None = None,
    group: Column | None = None,
    size: Column | None = None,
    piece_size: int | None = None,
) -> DataFrame:
    """Add a zero-based ``shard`` column using best-fit-decreasing bin packing of whole groups.

    Pass either a shard ``capacity``, to keep the shard count low, or ``n_shards``, to get at most that
    many shards of similar size. An oversized group gets its own shard. By default, ``group`` is the
    text (null is treated as empty) and ``size`` is ``document_size``. Null group keys form one group,
    a size that is null or below 1 counts as 1, and duplicate rows are preserved.

    ``piece`` hash-partitions a shard's rows into parts of about ``piece_size``, small enough for one
    task to write. It defaults to the input split size.

    Only the histogram of group sizes is collected to the driver. Since d distinct sizes sum to at
    least d * d / 2, it has fewer than 15 million rows for 100 TB.
    """
    if (capacity is None) == (n_shards is None) or (capacity or n_shards or 0) < 1:
        raise ValueError("give either a positive capacity or a positive n_shards")
    key_col = unique_column_name(docs, "group_key")
    serialised_group = text_or_empty() if group is None else to_json(array(group))
    keyed = docs.withColumn(key_col, unhex(md5(serialised_group)))
    row_size = greatest(
        (document_size() if size is None else size).cast("long"), lit(1)
    )
    groups = checkpointed(
        keyed.groupBy(key_col).agg(
            F.sum(row_size).alias("size"), count("*").alias("n_rows")
        )
    )

    size_counts = (
        groups.groupBy("size").count().toArrow().sort_by([("size", "descending")])
    )
    histogram = list(
        zip(size_counts["size"].to_pylist(), size_counts["count"].to_pylist())
    )
    packing = (
        best_fit_decreasing(histogram, capacity)
        if capacity
        else pack_into(histogram, n_shards)
    )
    first_items = np.array(packing.first_items)
    bins = np.array(packing.bins, np.int32)

    @arrow_udf("int")
    def lookup_shard(items: pa.Array) -> pa.Array:
        return pa.array(
            bins[np.searchsorted(first_items, items.to_numpy(), "right") - 1]
        )

    group_shards = checkpointed(
        with_global_row_number(groups, [desc("size"), key_col], "item").withColumn(
            "shard", lookup_shard("item")
        )
    )
    piece_size = piece_size or _get_max_partition_bytes(docs.sparkSession)
    piece_counts = group_shards.groupBy("shard").agg(
        ceil((F.sum("size") + _ROW_COST * F.sum("n_rows")) / piece_size).alias("piece")
    )
    sharded_docs = skew_safe_join(
        skew_safe_join(
            keyed.drop("shard", "piece"),
            group_shards.select(key_col, "shard"),
            [key_col],
        ),
        piece_counts,
        ["shard"],
    )
    return sharded_docs.withColumn(
        "piece", pmod(xxhash64("doc_id", key_col), "piece")
    ).drop(key_col)


def write_shards(sharded_docs: DataFrame, path: str) -> DataFrame:
    """Write ``shard=<n>/piece=<m>`` partitions to a new ``path`` and return the written rows with their ``slot``.

    ``slot`` is a row's zero-based position in its shard when the pieces are read in order. Within a
    piece, rows are sorted by ``doc_id``, nulls first.
    """
    df = sharded_docs.drop("slot")
    partition_cols = ["shard", "piece"]
    writer = (
        df.repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "doc_id")
        .write.option("maxRecordsPerFile", 0)
    )
    writer.parquet(path, partitionBy=partition_cols, compression="zstd")

    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    offset_col = unique_column_name(stored, "before")
    row_counts = stored.groupBy(partition_cols).agg(count("*").alias(offset_col))
    window_spec = Window.partitionBy("shard").orderBy("piece")
    offsets = checkpointed(
        row_counts.withColumn(
            offset_col, F.sum(offset_col).over(window_spec) - col(offset_col)
        )
    )
    with_offsets = skew_safe_join(
        stored.withColumn("slot", stored.metadataColumn("_metadata")["row_index"]),
        offsets,
        partition_cols,
    )
    return with_offsets.withColumn("slot", col("slot") + col(offset_col)).drop(
        offset_col
    )


def _get_max_partition_bytes(spark: SparkSession) -> int:
    """The setting ``spark.sql.files.maxPartitionBytes``, which is spelled like "128m", as a number."""
    number, unit = re.match(
        r"(\d+)([kmgtp]?)", spark.conf.get("spark.sql.files.maxPartitionBytes").lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
