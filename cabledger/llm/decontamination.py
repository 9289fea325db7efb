"""Detect and remove benchmark passages in training documents."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    explode,
    from_json,
    lit,
    md5,
    octet_length,
    pmod,
    size,
    struct,
    to_json,
    xxhash64,
)

from cabledger.llm.batches import make_row_udf, with_struct_fields
from cabledger.llm.spans import (
    SPANS_SCHEMA,
    total_span_length,
    merge_spans,
    remove_spans,
)
from cabledger.llm.suffix_automaton import SuffixAutomaton
from cabledger.operators.frames import unique_column_name, union_by_name
from cabledger.operators.joins import skew_safe_join
from cabledger.sources.workspace import checkpointed

# Words are runs of ASCII letters, digits and non-ASCII characters. Only A-Z are lower-cased.
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_NORMALISATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
# Longer items are added to the automaton in chunks that overlap, so no window is lost.
_WINDOWS_PER_CHUNK = 4096
# Automaton memory overhead per word, excluding the word's own bytes.
_BYTES_PER_WORD = 700
_PASSAGES_SCHEMA = f"struct<passages: {SPANS_SCHEMA}, item_ids: array<string>>"
_CONTAMINATION_SCHEMA = f"""struct<
    n_words: bigint, n_hit: bigint, longest_match: bigint, item_ids: array<string>, spans: {SPANS_SCHEMA}, clean_text: string
>"""


@dataclass(frozen=True)
class MatchConfig:
    """Match settings. A passage is ``window`` or more consecutive words of an item, or all of a shorter item.

    Each automaton indexes about ``block_words`` benchmark words, using roughly 700 bytes per word in every
    Python worker. Larger benchmarks are split into blocks, each requiring one pass over the documents.
    """

    window: int = 10
    block_words: int = 250_000

    def __post_init__(self) -> None:
        if min(self.window, self.block_words) < 1:
            raise ValueError("window and block_words must be positive")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add columns describing the overlap between each row's ``text`` and ``benchmark`` (``item_id``, ``text``).

    ``n_words`` counts all words, ``n_hit`` those in matched passages, and ``longest_match`` those in
    the longest passage. ``item_ids`` lists the matched items as sorted strings, ``spans`` holds the
    matched character ranges, and ``clean_text`` is the text with those ranges removed.

    Null text has no words and stays null. Items without words match nothing; items with a null id
    match but are not listed. Duplicate items count once, and duplicate documents get the same result.
    """
    chunks = checkpointed(_chunk_benchmark_items(benchmark, config.window))
    text_bytes = aggregate(
        "words", lit(0), lambda total, word: total + octet_length(word)
    )
    size_in_words = (
        chunks.agg(F.sum(size("words") + text_bytes / _BYTES_PER_WORD)).first()[0] or 1
    )
    n_blocks = math.ceil(size_in_words / config.block_words)

    def build_automaton(block: int) -> SuffixAutomaton:
        rows = chunks.filter(
            pmod(xxhash64("item_id", "words"), lit(n_blocks)) == block
        ).toArrow()
        return SuffixAutomaton(
            zip(rows["item_id"].to_pylist(), rows["words"].to_pylist()), config.window
        )

    digest_col = unique_column_name(docs, "digest")
    prior_matches_col = unique_column_name(docs, "earlier")
    if n_blocks == 1:
        docs = docs.withColumn(
            prior_matches_col, lit(None).cast(f"array<{_PASSAGES_SCHEMA}>")
        )
    else:
        matches = union_by_name(
            checkpointed(_find_passages_per_text(docs, build_automaton(block)))
            for block in range(1, n_blocks)
        )
        matches_by_text = matches.groupBy(col("digest").alias(digest_col)).agg(
            to_json(collect_list("found")).alias(prior_matches_col)
        )
        docs = skew_safe_join(
            docs.withColumn(digest_col, md5("text")),
            matches_by_text,
            [digest_col],
            "left",
        ).drop(digest_col)
        docs = docs.withColumn(
            prior_matches_col,
            from_json(prior_matches_col, f"array<{_PASSAGES_SCHEMA}>"),
        )
    return with_struct_fields(
        docs, _match_contamination(build_automaton(0), prior_matches_col)
    ).drop(prior_matches_col)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    max_coverage: float = 0.5,
) -> DataFrame:
    """Remove benchmark passages from ``text``, leaving the other columns of ``docs`` unchanged.

    A document is dropped if the fraction of its words in matched passages exceeds ``max_coverage``.
    """
    wrapped_docs = docs.select(struct("*").alias("row"), "text")
    retained_docs = find_contamination(wrapped_docs, benchmark, config).filter(
        col("n_hit") <= max_coverage * col("n_words")
    )
    return retained_docs.select(
        col("row").withField("text", col("clean_text")).alias("row")
    ).select("row.*")


def normalise_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_NORMALISATION_TABLE).split()


def _chunk_benchmark_items(benchmark: DataFrame, window: int) -> DataFrame:
    def split_into_chunks(text: str | None) -> list[list[bytes]]:
        words = normalise_words(text)
        starts = range(0, max(1, len(words) - window + 1), _WINDOWS_PER_CHUNK)
        return [
            words[start : start + _WINDOWS_PER_CHUNK + window - 1]
            for start in starts
            if words
        ]

    chunk_udf = make_row_udf(split_into_chunks, "array<array<binary>>")
    items = benchmark.select(
        col("item_id").cast("string"), chunk_udf("text").alias("stretches")
    )
    return items.select("item_id", explode("stretches").alias("words")).distinct()


def _find_passages_per_text(docs: DataFrame, automaton: SuffixAutomaton) -> DataFrame:
    """Return the ``digest`` and matches (``found``) of each distinct text that matches one benchmark block."""

    def find_passages(text: str | None) -> tuple | None:
        passages, item_ids = automaton.shared_passages(normalise_words(text))
        return (passages, sorted(item_ids - {None})) if passages else None

    matches = docs.select(
        md5("text").alias("digest"),
        make_row_udf(find_passages, _PASSAGES_SCHEMA)("text").alias("found"),
    )
    return matches.filter(col("found").isNotNull()).dropDuplicates(["digest"])


def _match_contamination(automaton: SuffixAutomaton, prior_matches_col: str) -> Column:
    """Match ``text`` against ``automaton`` and merge in the other blocks' matches from ``prior_matches_col``."""

    def compute_contamination(
        text: str | None, prior_matches: list[dict] | None
    ) -> tuple:
        words = normalise_words(text)
        passages, item_ids = automaton.shared_passages(words)
        for block_matches in prior_matches or ():
            passages += [
                (passage["start"], passage["end"])
                for passage in block_matches["passages"]
            ]
            item_ids.update(block_matches["item_ids"])
        if not passages:
            return len(words), 0, 0, [], [], text
        word_spans = merge_spans(passages)
        word_offsets = [word.span() for word in _WORD.finditer(text)]
        char_spans = [
            (word_offsets[start][0], word_offsets[end - 1][1])
            for start, end in word_spans
        ]
        longest_match = max(end - start for start, end in passages)
        return (
            len(words),
            total_span_length(word_spans),
            longest_match,
            sorted(item_ids - {None}),
            char_spans,
            remove_spans(text, char_spans),
        )

    return make_row_udf(compute_contamination, _CONTAMINATION_SCHEMA)(
        "text", prior_matches_col
    )
