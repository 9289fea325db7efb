"""Exact substring deduplication: remove long repeated byte strings from a corpus using suffix arrays.

A global suffix array would shuffle many times the size of the corpus. Instead, fingerprints select
the text fragments to co-locate, and a suffix array per block of fragments verifies each repeat
byte for byte. Identical windows have the same anchor (see ``anchors``). For each anchor:

- a segment with the same digest as an earlier one is co-located with it, after merging adjacent duplicates;
- all distinct segments are co-located with each other;
- if those do not fit in a block, each of their windows is co-located with an earlier one with the same digest.

Most text contains only unique anchors and is never sorted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    expr,
    floor,
    inline,
    lag,
    lead,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from cabledger.llm.anchors import PAGE_SIZE, Fingerprinter
from cabledger.llm.batches import (
    select_non_null_texts,
    positions_in_runs,
    make_row_udf,
    iter_rows,
    with_struct_fields,
)
from cabledger.llm.groups import MAX_HOT_KEYS, deduplicate_wide_rows
from cabledger.llm.spans import SPANS_SCHEMA, merge_spans, remove_spans
from cabledger.llm.suffix_array import lcp_array, suffix_array
from cabledger.sources.workspace import checkpointed

BLOCK_BYTES = 1 << 18
# Maximum number of bytes that the distinct segments of one anchor may add to a block.
ANCHOR_BYTES = 1 << 20
# Hot anchors are salted into groups of about this many segments, estimated from a sample of the documents.
# The estimate only affects load balancing, not the result.
SEGMENTS_PER_SALT = 10_000
COUNTED_SHARE = 0.02

_ROWS_PER_BATCH = 1 << 16
_SEGMENT_SCHEMA = "anchor bigint, digest bigint, doc_id bigint, start bigint, n_windows bigint, periodic boolean"
_COPY_COLUMNS = ("doc_id", "start", "n_windows", "source_id", "source_start")
_NO_WINDOW = np.iinfo(np.int64).max


def remove_repeated_spans(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row of ``docs``.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` that also starts
    earlier in the input: in a document with a smaller id, or earlier in the same one. A span may
    split a multi-byte character. Null text is treated as empty. Rows with a null id are kept intact
    and excluded from matching. Each id must identify one text: rows that share an id are treated as
    one document and all get the same result.
    """
    if not 1 <= min_bytes <= PAGE_SIZE:
        raise ValueError(f"min_bytes must be between 1 and {PAGE_SIZE}")
    # Unless there are duplicate rows, all three joins below share this plan, so Spark shuffles the texts only once.
    valid_docs = select_non_null_texts(docs).withColumn(
        "text", col("text").cast("binary")
    )
    texts = deduplicate_wide_rows(valid_docs, "doc_id")
    segments = checkpointed(_find_candidate_segments(texts, min_bytes))
    first_occurrences = segments.filter("source_id IS NULL")
    copies = segments.filter("source_id IS NOT NULL").select(*_COPY_COLUMNS)
    copies = copies.union(
        _find_copied_windows(
            first_occurrences.filter("route IS NULL"), texts, min_bytes
        )
    )
    variants = first_occurrences.filter("route IS NOT NULL").select(
        "route", "doc_id", "start", _end_offset(min_bytes).alias("end")
    )
    fragments = _cut(
        variants.union(_colocate_copies_with_sources(copies, min_bytes)), texts
    )
    blocks = fragments.repartition("route").sortWithinPartitions("route")
    repeats = blocks.mapInArrow(
        partial(_find_repeats_per_block, min_bytes),
        "doc_id bigint, start bigint, end bigint",
    )

    null_docs = docs.filter("doc_id IS NULL OR text IS NULL").selectExpr(
        "doc_id", "binary(text) AS text"
    )
    with_repeats = valid_docs.join(
        _collect_per_document(repeats), "doc_id", "left"
    ).unionByName(null_docs, allowMissingColumns=True)
    remove_repeats_udf = make_row_udf(
        _remove_repeats, f"struct<n_bytes: bigint, spans: {SPANS_SCHEMA}, kept: binary>"
    )
    return with_struct_fields(with_repeats, remove_repeats_udf("text", "items")).drop(
        "text", "items"
    )


def _find_candidate_segments(texts: DataFrame, width: int) -> DataFrame:
    """Return the segments that may contain a repeated window.

    A duplicate segment references an earlier occurrence as its source. The others get a ``route``,
    the partition key that co-locates an anchor's segments, which is null if the anchor has too many.
    """

    def extract_segments(df: DataFrame) -> DataFrame:
        return _map_with_fingerprinter(
            df, width, Fingerprinter.segments, _SEGMENT_SCHEMA
        )

    sample_counts = (
        extract_segments(texts.sample(COUNTED_SHARE, seed=0)).groupBy("anchor").count()
    )
    hot_anchors = sample_counts.select(
        "anchor",
        ceil(col("count") / (COUNTED_SHARE * SEGMENTS_PER_SALT)).alias("salts"),
    )
    hot_anchors = checkpointed(
        hot_anchors.filter("salts > 1")
        .orderBy(desc("salts"), "anchor")
        .limit(MAX_HOT_KEYS)
    )
    salted = extract_segments(texts).join(broadcast(hot_anchors), "anchor", "left")
    salted = salted.withColumn("salt", pmod(_page_key(), "salts")).drop("salts")

    anchor_spec = Window.partitionBy("anchor", "salt")
    ordered_spec = anchor_spec.orderBy("digest", "doc_id", "start")
    neighbour_digest = coalesce(
        lag("digest").over(ordered_spec), lead("digest").over(ordered_spec)
    )
    linked = _with_sources(salted, ordered_spec, neighbour=neighbour_digest)
    recurring = linked.filter("neighbour IS NOT NULL OR periodic OR salt IS NOT NULL")
    distinct_bytes = when(col("source_id").isNull(), _end_offset(width) - col("start"))
    with_group_bytes = recurring.withColumn(
        "group_bytes", F.sum(distinct_bytes).over(anchor_spec)
    )
    has_variants = col("group_bytes") > distinct_bytes
    candidates = with_group_bytes.filter(
        col("source_id").isNotNull()
        | col("salt").isNotNull()
        | col("periodic")
        | has_variants
    )
    fits_in_block = (
        col("source_id").isNull()
        & col("salt").isNull()
        & (col("group_bytes") <= ANCHOR_BYTES)
    )
    return candidates.select(
        *_COPY_COLUMNS, when(fits_in_block, col("anchor")).alias("route")
    )


def _find_copied_windows(
    segments: DataFrame, texts: DataFrame, width: int
) -> DataFrame:
    """Return the windows of ``segments`` that have a source, linking by digest within each salt, then across salts."""

    def extract_windows(
        fingerprinter: Fingerprinter, text: bytes, items: list[dict]
    ) -> Iterator[dict]:
        for start, end in merge_spans(
            (item["start"], item["start"] + item["n_windows"]) for item in items
        ):
            yield from fingerprinter.windows(text, start, end - start)

    texts_with_segments = texts.join(
        _collect_per_document(segments.select("doc_id", "start", "n_windows")), "doc_id"
    )
    windows = _map_with_fingerprinter(
        texts_with_segments,
        width,
        extract_windows,
        "digest bigint, doc_id bigint, start bigint",
    )
    n_salts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    window_spec = Window.partitionBy("digest", "salt").orderBy("doc_id", "start")
    linked_within_salts = _with_sources(
        windows.withColumn("salt", pmod(_page_key(), lit(n_salts))), window_spec
    )
    with_unsalted_heads = linked_within_salts.withColumn(
        "salt", when(col("source_id").isNotNull(), col("salt"))
    )
    renamed = with_unsalted_heads.withColumnsRenamed(
        {"source_id": "near_id", "source_start": "near_start"}
    )
    linked_across_salts = _with_sources(renamed, window_spec)
    source_cols = (
        coalesce(f"near_{suffix}", f"source_{suffix}").alias(f"source_{suffix}")
        for suffix in ("id", "start")
    )
    return linked_across_salts.select(
        "doc_id", "start", lit(1).alias("n_windows"), *source_cols
    ).filter("source_id IS NOT NULL")


def _with_sources(
    df: DataFrame, window_spec: WindowSpec, **extra_cols: Column
) -> DataFrame:
    """Set each row's source to the previous row if their digests match. Chaining keeps sources from becoming hot keys."""
    is_copy = lag("digest").over(window_spec) == col("digest")
    return df.withColumns(
        {
            "source_id": when(is_copy, lag("doc_id").over(window_spec)),
            "source_start": when(is_copy, lag("start").over(window_spec)),
            **extra_cols,
        }
    )


def _colocate_copies_with_sources(copies: DataFrame, width: int) -> DataFrame:
    """Assign the same ``route`` to a page's copies and their sources, merging overlapping ranges."""
    copy_and_source = array(
        struct("doc_id", "start"),
        expr("struct(source_id AS doc_id, source_start AS start)"),
    )
    paged = copies.withColumn("page", floor(col("start") / PAGE_SIZE)).withColumn(
        "target", col("doc_id")
    )
    ranges = paged.repartition("target", "page").select(
        "target", "page", "n_windows", inline(copy_and_source)
    )
    ranges = ranges.withColumn("end", _end_offset(width))
    window_spec = Window.partitionBy("target", "page", "doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    islands = ranges.withColumn("gap", col("start") > prev_max_end).withColumn(
        "piece", count_if("gap").over(window_spec)
    )
    merged = islands.groupBy("target", "page", "doc_id", "piece").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.select(
        xxhash64("target", "page").alias("route"), "doc_id", "start", "end"
    )


def _cut(ranges: DataFrame, texts: DataFrame) -> DataFrame:
    """Slice each range from its text and return its ``route``, ``doc_id``, ``start`` and ``bytes``."""

    def slice_text(text: bytes, items: list[dict]) -> list[tuple]:
        return [
            (item["route"], item["start"], text[item["start"] : item["end"]])
            for item in items
        ]

    slice_udf = make_row_udf(
        slice_text, "array<struct<route: bigint, start: bigint, bytes: binary>>"
    )
    sliced = texts.join(_collect_per_document(ranges), "doc_id").select(
        "doc_id", slice_udf("text", "items").alias("pieces")
    )
    return sliced.select("doc_id", inline("pieces")).select(
        "route", "doc_id", "start", "bytes"
    )


def _find_repeats_per_block(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Batch whole routes into blocks and yield each block's repeats. Mixing routes cannot cause false positives."""
    block, block_bytes = [], 0
    for _, fragments in groupby(iter_rows(batches), itemgetter(0)):
        for _, doc_id, start, content in fragments:
            block.append((doc_id, start, content))
            block_bytes += len(content)
        if block_bytes >= BLOCK_BYTES:
            yield _find_repeated_ranges(block, width)
            block, block_bytes = [], 0
    if block_bytes:
        yield _find_repeated_ranges(block, width)


def _find_repeated_ranges(
    fragments: list[tuple[int, int, bytes]], width: int
) -> pa.RecordBatch:
    """Return the ranges covered by windows that also occur in ``fragments`` at an earlier corpus position."""
    ids, starts, contents = zip(*fragments)
    doc_ids, doc_ranks = np.unique(np.array(ids, np.int64), return_inverse=True)
    lengths = np.array([len(content) for content in contents])
    offsets = positions_in_runs(lengths)
    # Positions sort windows by document, then by start. Windows that overrun their fragment get a sentinel.
    positions = np.repeat((doc_ranks << 32) + starts, lengths) + offsets
    positions[offsets > np.repeat(lengths - width, lengths)] = _NO_WINDOW

    data = np.frombuffer(b"".join(contents), np.uint8)
    suffixes = suffix_array(data, width)
    group_starts = np.flatnonzero(lcp_array(data, suffixes, width) < width)
    positions = positions[suffixes]
    earliest = np.repeat(
        np.minimum.reduceat(positions, group_starts),
        np.diff(group_starts, append=len(suffixes)),
    )
    repeated = np.sort(positions[(positions > earliest) & (positions != _NO_WINDOW)])

    is_range_start = np.diff(repeated, prepend=-width - 1) > width
    ranks, first_starts = np.divmod(repeated[is_range_start], 1 << 32)
    last_starts = repeated[np.roll(is_range_start, -1)] % (1 << 32)
    return pa.record_batch(
        {"doc_id": doc_ids[ranks], "start": first_starts, "end": last_starts + width}
    )


def _remove_repeats(text: bytes | None, items: list[dict] | None) -> tuple:
    text = text or b""
    spans = merge_spans(
        (item["start"], item["end"]) for item in items or () if item["end"] <= len(text)
    )
    return len(text), spans, remove_spans(text, spans)


def _map_with_fingerprinter(
    df: DataFrame,
    width: int,
    generate_pages: Callable[..., Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Flat-map each row with ``generate_pages``, passing it a fingerprinter and the columns after ``doc_id``."""
    column_names = [field.split()[0] for field in schema.split(",")]

    def to_record_batch(pages: list[dict]) -> pa.RecordBatch:
        return pa.record_batch(
            {
                name: np.concatenate([page[name] for page in pages])
                for name in column_names
            }
        )

    def fingerprint_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fingerprinter = Fingerprinter(width)
        buffer = []
        n_rows = 0
        for doc_id, *values in iter_rows(batches):
            for page in generate_pages(fingerprinter, *values):
                buffer.append(page | {"doc_id": np.full(len(page["start"]), doc_id)})
                n_rows += len(page["start"])
                if n_rows >= _ROWS_PER_BATCH:
                    yield to_record_batch(buffer)
                    buffer, n_rows = [], 0
        if buffer:
            yield to_record_batch(buffer)

    return df.mapInArrow(fingerprint_partition, schema)


def _collect_per_document(df: DataFrame) -> DataFrame:
    """Collect each document's distinct rows into an ``items`` array, which has at most a few entries per byte of text."""
    return df.groupBy("doc_id").agg(
        collect_set(struct(*df.drop("doc_id").columns)).alias("items")
    )


def _end_offset(width: int) -> Column:
    return col("start") + col("n_windows") + (width - 1)


def _page_key() -> Column:
    return xxhash64("doc_id", floor(col("start") / PAGE_SIZE))
