"""Helpers for running Python UDFs on size-bounded Arrow batches of text and viewing them as NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from cabledger.operators.frames import unique_column_name

# Intermediate arrays use tens of bytes per byte of text; at this size they fit in the CPU cache.
SLICE_BYTES = 1 << 20
# Spark's default of 64 MB per Arrow batch of text uses about 100 MB of off-heap memory per task.
BATCH_BYTES = 2 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def make_batch_udf(
    func: Callable[..., pa.Array], return_type: str, max_size: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create a UDF that passes its arguments to ``func`` as Arrow arrays.

    Each call receives at most ``max_size`` text bytes and list elements combined, or a single oversized row.
    Sets the session's Arrow batch size to ``BATCH_BYTES`` unless it is already configured.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_CONF, None) is None:
        conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)

    def apply_to_slices(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in bounded_slices(
                sum(map(_value_lengths, columns)), max_size
            ):
                yield func(*(column[row_slice] for column in columns))

    # Mark the UDF nondeterministic so Catalyst does not duplicate the call in every filter on its result.
    return arrow_udf(apply_to_slices, return_type).asNondeterministic()


def make_row_udf(
    func: Callable[..., object], return_type: str
) -> Callable[..., Column]:
    """Create a UDF with ``make_batch_udf`` that calls ``func`` on each row's Python values."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_to_rows(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [func(*row) for row in zip(*(column.to_pylist() for column in columns))],
            arrow_type,
        )

    return make_batch_udf(apply_to_rows, return_type)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of ``batches`` as Python tuples, converting one size-bounded slice at a time."""
    for batch in batches:
        for row_slice in bounded_slices(
            sum(map(_value_lengths, batch.columns)), SLICE_BYTES
        ):
            yield from zip(*(column[row_slice].to_pylist() for column in batch.columns))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any existing column of the same name."""
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            field: col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def select_non_null_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows where either is null."""
    return docs_df.select("doc_id", "text").where(
        "doc_id IS NOT NULL AND text IS NOT NULL"
    )


def bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices whose ``sizes`` sum to at most ``max_size``; an oversized row gets its own slice."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_sizes,
                    cumulative_sizes[start] - sizes[start] + max_size,
                    "right",
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their start offsets, plus the final end offset."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into an Arrow binary array; the inverse of ``flatten_bytes``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run ``lengths`` to start offsets, plus the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given consecutive run ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split ``texts`` on ASCII whitespace and return the dictionary-encoded words with their row indices."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    row_indices = pc.list_parent_indices(word_lists)
    is_non_empty = pc.not_equal(pc.binary_length(words), 0)
    return (
        words.filter(is_non_empty).dictionary_encode(),
        row_indices.filter(is_non_empty).to_numpy(),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _value_lengths(column: pa.Array) -> np.ndarray:
    if pa.types.is_primitive(column.type):
        return np.ones(len(column), np.int64)
    lengths = (
        pc.list_value_length(column)
        if pa.types.is_list(column.type)
        else pc.binary_length(column)
    )
    return lengths.fill_null(0).to_numpy()
