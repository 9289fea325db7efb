"""Utilities for merging and removing half-open text spans."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from typing import AnyStr

Span = tuple[int, int]
SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent ``spans`` into a sorted list of disjoint, non-empty spans."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        elif start < end:
            merged.append((start, end))
    return merged


def total_span_length(spans: Iterable[Span]) -> int:
    return sum(end - start for start, end in spans)


def count_overlapping(candidates: Iterable[Span], spans: Sequence[Span]) -> int:
    """Count the ``candidates`` that overlap any of ``spans``, which must be sorted and disjoint."""
    ends = [end for _, end in spans]
    return sum(
        (index := bisect_right(ends, start)) < len(spans) and spans[index][0] < end
        for start, end in candidates
    )


def remove_spans(text: AnyStr, spans: Sequence[Span]) -> AnyStr:
    """Return ``text`` with ``spans`` removed. The spans must be sorted and disjoint."""
    starts = [0, *(end for _, end in spans)]
    ends = [*(start for start, _ in spans), len(text)]
    return text[:0].join(text[start:end] for start, end in zip(starts, ends))
