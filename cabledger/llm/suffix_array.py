"""Suffix array construction by two-stage sorting (Itoh and Tanaka, 1999), for one block of bytes in a task.

Suffixes are compared on their first ``depth`` bytes, zero-padded past the end of the block. This is
enough to make identical substrings of that length adjacent, and long repeats add no extra cost.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cabledger.llm.batches import bounded_slices, lengths_to_offsets, positions_in_runs

_SUFFIXES_PER_BATCH = 8192


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes of ``data`` in lexicographic order.

    Only S-type suffixes (those smaller than their successors) are sorted directly. Within each
    first-byte bucket they follow the L-type suffixes, which are ordered by their successors.
    A single ascending scan of the buckets therefore induces the position of every L-type suffix.
    """
    suffixes = np.empty(len(data), np.int64)
    if not len(data):
        return suffixes
    # All suffixes that start in the same run of equal bytes have the same type; the last run is L-type.
    run_starts = np.flatnonzero(np.append(True, data[1:] != data[:-1]))
    run_lengths = np.diff(run_starts, append=len(data))
    is_s_type = np.repeat(
        np.append(data[run_starts[:-1]] < data[run_starts[1:]], False), run_lengths
    )
    offsets_in_run = positions_in_runs(run_lengths)

    bucket_offsets = lengths_to_offsets(np.bincount(data, minlength=256))
    s_suffixes = _sort_suffixes_by_prefix(data, np.flatnonzero(is_s_type), depth)
    cumulative_l_counts = np.cumsum(np.bincount(data[~is_s_type], minlength=256))
    suffixes[np.arange(len(s_suffixes)) + cumulative_l_counts[data[s_suffixes]]] = (
        s_suffixes
    )

    bucket_heads = bucket_offsets[:-1].copy()
    suffixes[bucket_heads[data[-1]]] = len(data) - 1
    bucket_heads[data[-1]] += 1
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        bucket = suffixes[bucket_offsets[byte] : bucket_offsets[byte + 1]]
        # Lower buckets have induced the last suffix of each L-type run. Induce the rest by distance from the run's end.
        run_ends = bucket[: bucket_heads[byte] - bucket_offsets[byte]]
        lengths = offsets_in_run[run_ends] + 1
        distances = positions_in_runs(lengths)
        bucket[: len(distances)] = (np.repeat(run_ends, lengths) - distances)[
            np.argsort(distances, kind="stable")
        ]

        predecessors = bucket[bucket > 0] - 1
        predecessors = predecessors[data[predecessors] > byte]
        predecessors = predecessors[np.argsort(data[predecessors], kind="stable")]
        counts = np.bincount(data[predecessors], minlength=256)
        suffixes[np.repeat(bucket_heads, counts) + positions_in_runs(counts)] = (
            predecessors
        )
        bucket_heads += counts
    return suffixes


def lcp_array(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return the longest common prefix length of each suffix and the previous one in ``suffixes``, capped at ``depth``."""
    prefixes = _prefix_view(data, depth + 1)
    lengths = np.zeros(len(suffixes), np.int64)
    for start in range(1, len(suffixes), _SUFFIXES_PER_BATCH):
        batch = prefixes[suffixes[start - 1 : start + _SUFFIXES_PER_BATCH]]
        mismatches = batch[1:] != batch[:-1]
        mismatches[:, depth] = True
        lengths[start : start + _SUFFIXES_PER_BATCH] = mismatches.argmax(axis=1)
    lengths[1:] = np.minimum(
        lengths[1:], len(data) - np.maximum(suffixes[1:], suffixes[:-1])
    )
    return lengths


def _sort_suffixes_by_prefix(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Sort ``suffixes`` by their first eight bytes as an integer key, breaking ties on the first ``depth`` bytes."""
    keys = _prefix_view(data, 8)[suffixes].view(">u8").ravel().astype(np.uint64)
    key_order = np.argsort(keys)
    suffixes = suffixes[key_order]
    keys = keys[key_order]
    prefixes = _prefix_view(data, depth)
    group_sizes = np.diff(
        np.flatnonzero(keys[1:] != keys[:-1]) + 1, prepend=0, append=len(keys)
    )
    tie_indices = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes))
    tie_sizes = group_sizes[group_sizes > 1]
    tie_bounds = lengths_to_offsets(tie_sizes)
    for batch in bounded_slices(tie_sizes, _SUFFIXES_PER_BATCH):
        indices = tie_indices[tie_bounds[batch.start] : tie_bounds[batch.stop]]
        tied_suffixes = suffixes[indices]
        suffixes[indices] = tied_suffixes[
            np.argsort(prefixes[tied_suffixes].view(f"S{depth}").ravel(), kind="stable")
        ]
    return suffixes


def _prefix_view(data: np.ndarray, length: int) -> np.ndarray:
    """Return a view whose row i is the first ``length`` bytes of suffix i, zero-padded."""
    return sliding_window_view(np.pad(data, (0, length)), length)
