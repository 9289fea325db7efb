"""Content-defined chunking of text, so that identical windows in any two texts share the same anchor.

A window's anchor is its minimizer: the minimum hash over its substrings of one third the window width. A segment
is a run of consecutive windows with the same anchor; its window count is roughly the anchor width in bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Number of windows processed per page, which bounds memory use regardless of text length.
PAGE_SIZE = 1 << 16

_HASH_BASE = 0x9E3779B97F4A7C15
_POSITION_MASK = np.uint64(2 * PAGE_SIZE - 1)


class Fingerprinter:
    """Computes rolling hashes for windows of ``width`` bytes, using prefix sums to hash each substring in O(1)."""

    def __init__(self, width: int) -> None:
        self._width = width
        self._anchor_width = max(1, width // 3)
        self._byte_values = np.random.default_rng(0).integers(
            1 << 64, size=256, dtype=np.uint64
        )
        self._places = np.arange(PAGE_SIZE + width, dtype=np.uint64)
        self._powers, self._inverse_powers = (
            np.cumprod(np.full(PAGE_SIZE + width, base, np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
        )

    def segments(self, text: bytes) -> Iterator[dict[str, np.ndarray]]:
        """Yield each segment's ``anchor``, content ``digest``, ``start`` and ``n_windows``, one page at a time.

        Only ``periodic`` segments, in which the anchor occurs more than once, can contain duplicate windows.
        """
        for offset, prefix_sums in self._pages(text, 0, len(text) - self._width + 1):
            hashes = self._hashes(prefix_sums, self._anchor_width)
            sort_keys = (hashes & ~_POSITION_MASK) | self._places[: len(hashes)]
            minimizers = _sliding_minima(
                sort_keys, self._width - self._anchor_width + 1
            )
            minimizer_starts = _run_starts(minimizers)
            anchors = hashes[minimizers[minimizer_starts] & _POSITION_MASK]
            anchor_changes = _run_starts(anchors)
            starts = minimizer_starts[anchor_changes]
            n_windows = _run_lengths(starts, len(minimizers))
            digests = (
                prefix_sums[starts + n_windows + self._width - 1] - prefix_sums[starts]
            ) * self._inverse_powers[starts]
            yield {
                "anchor": anchors[anchor_changes].view(np.int64),
                "digest": digests.view(np.int64),
                "start": offset + starts,
                "n_windows": n_windows,
                "periodic": _run_lengths(anchor_changes, len(minimizer_starts)) > 1,
            }

    def windows(
        self, text: bytes, start: int, n_windows: int
    ) -> Iterator[dict[str, np.ndarray]]:
        """Yield the ``digest`` and ``start`` of up to ``n_windows`` windows, beginning at offset ``start``."""
        for offset, prefix_sums in self._pages(
            text, start, min(start + n_windows, len(text) - self._width + 1)
        ):
            digests = self._hashes(prefix_sums, self._width)
            yield {
                "digest": digests.view(np.int64),
                "start": offset + np.arange(len(digests)),
            }

    def _pages(
        self, text: bytes, start: int, stop: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        data = np.frombuffer(text, np.uint8)
        for offset in range(start, stop, PAGE_SIZE):
            page = data[offset : min(offset + PAGE_SIZE, stop) + self._width - 1]
            prefix_sums = np.zeros(len(page) + 1, np.uint64)
            np.cumsum(
                self._byte_values.take(page) * self._powers[: len(page)],
                out=prefix_sums[1:],
            )
            yield offset, prefix_sums

    def _hashes(self, prefix_sums: np.ndarray, length: int) -> np.ndarray:
        return (prefix_sums[length:] - prefix_sums[:-length]) * self._inverse_powers[
            : len(prefix_sums) - length
        ]


def _sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window, doubling the covered span on each pass."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))


def _run_lengths(starts: np.ndarray, end: int) -> np.ndarray:
    return np.concatenate((starts[1:], [end])) - starts
