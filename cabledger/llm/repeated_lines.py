"""Deduplicate lines or paragraphs (units) across a corpus by digest, keeping the first occurrence.

A passage pasted into other text can start and end mid-line, and a short one may not cover any full
line. To detect these too, each unit's clauses can be hashed and grouped along with the unit.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, inline, struct, when

from cabledger.llm.batches import make_row_udf, with_struct_fields
from cabledger.llm.groups import salted_group_join
from cabledger.llm.spans import (
    SPANS_SCHEMA,
    Span,
    count_overlapping,
    merge_spans,
    remove_spans,
)
from cabledger.operators.frames import unique_column_name
from cabledger.operators.joins import skew_safe_join
from cabledger.sources.workspace import checkpointed

# A unit includes its trailing newlines, so removing it leaves no blank line.
UNIT_PATTERNS = {
    "line": re.compile(r"[^\n]+\n?"),
    "paragraph": re.compile(r"\S[^\n]*+(?:\n[^\S\n]*+\S[^\n]*+)*+\s*"),
}
# A clause ends at a delimiter with no other delimiter in the preceding 12 characters. This makes clauses long
# enough that chance matches are rare, and splits a passage at the same boundaries wherever it appears.
_CLAUSE_END = re.compile(r"[,.:;!?](?<=[^,.:;!?]{12}.)\s++(?=\S)")
_UNIT_HASHES_SCHEMA = "array<struct<digest: binary, place: bigint>>"
_CLEANED_SCHEMA = (
    f"struct<text: string, n_units: bigint, n_removed: bigint, spans: {SPANS_SCHEMA}>"
)


def remove_repeated_units(
    docs: DataFrame,
    unit: str = "line",
    min_words: int = 1,
    rank: Column | None = None,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove duplicate units from ``text`` and record their original character ranges in ``spans``.

    Units are compared after NFKC normalisation, case folding and whitespace collapsing. The first
    occurrence is kept, ordered by ``rank`` if given (nulls last), then ``doc_id`` and offset. Runs of
    consecutive duplicates are removed if they total at least ``min_words`` words; the default removes
    all duplicates. If ``passage_words`` is set, runs of duplicate clauses with at least that many
    words are also removed, even from a unit that is not itself a duplicate.

    ``n_removed`` counts how many of the ``n_units`` units were fully or partly removed. Blank units
    are ignored, and null text stays null. Rows with a null id pass through and do not affect other
    rows. Each id must identify one text: rows sharing an id are one document and get the same result.
    """
    if unit not in UNIT_PATTERNS:
        raise ValueError(f"unit must be one of {sorted(UNIT_PATTERNS)}")
    deduplicator = _UnitDeduplicator(UNIT_PATTERNS[unit], min_words, passage_words)
    rank_cols = (
        [] if rank is None else [rank.isNull().alias("unranked"), rank.alias("rank")]
    )
    digests_udf = make_row_udf(deduplicator.digests, _UNIT_HASHES_SCHEMA)
    hashed = docs.dropna(subset="doc_id").select(
        *rank_cols, "doc_id", digests_udf("text").alias("units")
    )
    units = hashed.select(*hashed.columns[:-1], inline("units"))
    sort_key = struct(*hashed.columns[:-1], "place")

    digest_stats = units.groupBy("digest").agg(
        count("*").alias("n_rows"),
        F.min(sort_key).alias("earliest"),
        F.min(when(col("place") % 2 == 0, sort_key)).alias("earliest_unit"),
    )
    duplicate_groups = checkpointed(digest_stats.filter("n_rows > 1"))
    duplicates = salted_group_join(
        units, duplicate_groups.drop("n_rows"), "digest", duplicate_groups
    ).filter(sort_key > col("earliest"))
    # A unit previously seen only as a clause is not a duplicate unit, so mark it as a duplicate clause instead.
    position = when(sort_key == col("earliest_unit"), col("place") + 1).otherwise(
        col("place")
    )
    positions_col = unique_column_name(docs, "places")
    positions_by_doc = checkpointed(
        duplicates.groupBy("doc_id").agg(collect_set(position).alias(positions_col))
    )
    docs_with_positions = skew_safe_join(docs, positions_by_doc, ["doc_id"], "left")
    return with_struct_fields(
        docs_with_positions,
        make_row_udf(deduplicator.cleaned, _CLEANED_SCHEMA)("text", positions_col),
    ).drop(positions_col)


def normalise_words(passage: str) -> list[str]:
    """Split ``passage`` on whitespace after NFKC normalisation and case folding."""
    return unicodedata.normalize("NFKC", passage).casefold().split()


@dataclass(frozen=True)
class _UnitDeduplicator:
    """Hash the units of a single text and remove those marked as duplicates.

    A unit and a clause can share a start offset, so positions (``place``) are encoded as
    2 * start for units and 2 * start + 1 for clauses.
    """

    pattern: re.Pattern
    min_words: int
    passage_words: int | None

    def digests(self, text: str | None) -> list[tuple[bytes, int]]:
        hashes = []
        for start, end in self._units(text):
            hashes.append((_digest(text[start:end]), 2 * start))
            if (
                self.passage_words
                and len(clauses := _split_clauses(text, start, end)) > 1
            ):
                hashes += [
                    (_digest(text[clause_start:clause_end]), 2 * clause_start + 1)
                    for clause_start, clause_end in clauses
                ]
        return hashes

    def cleaned(self, text: str | None, positions: list[int] | None) -> tuple:
        units = self._units(text)
        duplicate_positions = set(positions or ())
        if not duplicate_positions:
            return text, len(units), 0, []
        unit_runs = _find_long_repeated_runs(
            text,
            ((2 * start in duplicate_positions, start, end) for start, end in units),
            self.min_words,
        )
        spans = merge_spans(
            [*unit_runs, *self._passages(text, units, duplicate_positions)]
            if self.passage_words
            else unit_runs
        )
        return (
            remove_spans(text, spans),
            len(units),
            count_overlapping(units, spans),
            spans,
        )

    def _units(self, text: str | None) -> list[Span]:
        return [
            unit.span()
            for unit in self.pattern.finditer(text or "")
            if not unit[0].isspace()
        ]

    def _passages(
        self, text: str, units: list[Span], duplicate_positions: set[int]
    ) -> Iterator[Span]:
        """Yield spans of long runs of duplicate clauses, excluding trailing newlines if a run starts mid-unit."""
        clauses = (
            (
                2 * start in duplicate_positions
                or 2 * clause_start + 1 in duplicate_positions,
                clause_start,
                clause_end,
            )
            for start, end in units
            for clause_start, clause_end in _split_clauses(text, start, end)
        )
        unit_starts = {start for start, _ in units}
        for start, end in _find_long_repeated_runs(text, clauses, self.passage_words):
            yield start, (
                end
                if start in unit_starts
                else start + len(text[start:end].rstrip("\r\n"))
            )


def _split_clauses(text: str, start: int, end: int) -> list[Span]:
    return list(
        pairwise(
            [
                start,
                *(
                    delimiter.end()
                    for delimiter in _CLAUSE_END.finditer(text, start, end)
                ),
                end,
            ]
        )
    )


def _digest(passage: str) -> bytes:
    return xxhash.xxh3_128_digest(" ".join(normalise_words(passage)).encode())


def _find_long_repeated_runs(
    text: str, segments: Iterable[tuple[bool, int, int]], min_words: int
) -> Iterator[Span]:
    """Yield spans of consecutive duplicate ``segments`` (is_duplicate, start, end) with at least ``min_words`` words."""
    for is_duplicate, group in groupby(segments, itemgetter(0)):
        if is_duplicate:
            _, starts, ends = zip(*group)
            if len(text[starts[0] : ends[-1]].split()) >= min_words:
                yield starts[0], ends[-1]
