"""Word-shingle sets and their b-bit MinHash sketches (Li and König, 2010)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import expr

from cabledger.llm.batches import make_batch_udf, lengths_to_offsets, mix64, split_words

_SHINGLES_PER_BATCH = 1024
_MAX_PARITY_BITS = 1 << 16
_SKETCH_SCHEMA = "struct<n_shingles: bigint, set_digest: binary, bands: array<bigint>, signature: array<bigint>>"


@dataclass(frozen=True)
class MinHash:
    """A b-bit MinHash with ``bands * band_rows`` minima per set; signatures store the low ``bits`` of each.

    Sets with Jaccard similarity s share no LSH band with probability (1 - s ** band_rows) ** bands:
    by default 5 in a million at 0.75, and 5 in a hundred million at 0.8.
    """

    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 4
    bits: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_rows, self.bits) < 1
            or self.bits > 8
        ):
            raise ValueError("all sizes must be positive, and bits at most 8")

    @property
    def n_minima(self) -> int:
        return self.bands * self.band_rows

    def sketch(self, text: Column) -> Column:
        """Return a struct of the shingle set's size (``n_shingles``), ``set_digest``, ``bands`` and ``signature``."""
        return make_batch_udf(self._sketch_batch, _SKETCH_SCHEMA)(text)

    def shingles(self, text: Column) -> Column:
        """Return the full shingle set as 64-bit hashes."""

        def compute_shingles(texts: pa.Array) -> pa.Array:
            return pa.array(
                [shingle_set.view(np.int64) for shingle_set in self._sets(texts)],
                pa.list_(pa.int64()),
            )

        return make_batch_udf(compute_shingles, "array<bigint>")(text)

    def parities(self, text: Column) -> Column:
        """Hash the shingle set into a bitmap of 4 to 8 bits per shingle; each bit is the parity of its shingle count."""

        def to_bitmap(shingle_set: np.ndarray) -> np.ndarray:
            n_bits = min(max(64, 4 << len(shingle_set).bit_length()), _MAX_PARITY_BITS)
            return np.packbits(
                np.bincount(shingle_set.view(np.int64) % n_bits, minlength=n_bits) & 1
            ).view(np.int64)

        def compute_bitmaps(texts: pa.Array) -> pa.Array:
            return pa.array(
                [to_bitmap(shingle_set) for shingle_set in self._sets(texts)],
                pa.list_(pa.int64()),
            )

        return make_batch_udf(compute_bitmaps, "array<bigint>")(text)

    def similar(self, text: Column, other_text: Column, threshold_pct: int) -> Column:
        """Check whether the exact Jaccard similarity of the two shingle sets is at least ``threshold_pct`` percent."""

        def compare(texts: pa.Array, other_texts: pa.Array) -> pa.Array:
            results = []
            for left, right in zip(self._sets(texts), self._sets(other_texts)):
                n_common = len(np.intersect1d(left, right, assume_unique=True))
                results.append(
                    n_common > 0
                    and 100 * n_common
                    >= threshold_pct * (len(left) + len(right) - n_common)
                )
            return pa.array(results, pa.bool_())

        return make_batch_udf(compare, "boolean")(text, other_text)

    def estimate(self, left_col: str, right_col: str) -> Column:
        """Estimate Jaccard similarity from two signature columns, correcting for random collisions."""
        n_words = math.ceil(self.n_minima / 64)
        xor_exprs = [
            f"({left_col}[{i}] ^ {right_col}[{i}])" for i in range(n_words * self.bits)
        ]
        mismatch_count_sql = " + ".join(
            f"bit_count({' | '.join(xor_exprs[word::n_words])})"
            for word in range(n_words)
        )
        return 1 - expr(mismatch_count_sql) / (self.n_minima * (1 - 2.0**-self.bits))

    def estimate_error(self, similarity: float) -> float:
        """Return the standard deviation of ``estimate`` for sets with the given ``similarity``."""
        no_collision_prob = 1 - 2.0**-self.bits
        mismatch_prob = (1 - similarity) * no_collision_prob
        return (
            math.sqrt(mismatch_prob * (1 - mismatch_prob) / self.n_minima)
            / no_collision_prob
        )

    def _sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingle hashes. A text shorter than ``shingle_words`` forms one shingle."""
        words, row_indices = split_words(pc.ascii_lower(texts))
        vocabulary = words.dictionary.cast(pa.large_binary()).to_pylist()
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            words.indices.to_numpy()
        ]
        hashes = word_hashes.copy()
        for step in range(1, self.shingle_words):
            hashes = mix64(hashes)
            hashes[:-step] += word_hashes[step:] * (
                row_indices[step:] == row_indices[:-step]
            )
        for start, end in pairwise(
            lengths_to_offsets(np.bincount(row_indices, minlength=len(texts)))
        ):
            sorted_hashes = np.sort(
                hashes[start:end][: max(1, end - start - self.shingle_words + 1)]
            )
            yield np.concatenate(
                (
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                )
            )

    def _sketch_batch(self, texts: pa.Array) -> pa.Array:
        rng = np.random.default_rng(self.seed)
        multipliers, offsets = rng.integers(
            1 << 32, size=(2, self.n_minima, 1), dtype=np.uint32
        )
        multipliers |= 1
        shingle_sets = list(self._sets(texts))
        minima = np.full(
            (len(shingle_sets), self.n_minima), np.iinfo(np.uint32).max, np.uint32
        )
        for row_minima, shingle_set in zip(minima, shingle_sets):
            for start in range(0, len(shingle_set), _SHINGLES_PER_BATCH):
                permuted = multipliers * shingle_set[
                    start : start + _SHINGLES_PER_BATCH
                ].astype(np.uint32)
                permuted += offsets
                np.minimum(row_minima, permuted.min(axis=1), out=row_minima)
        fields = {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "set_digest": pa.array(
                map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
            ),
            "bands": _to_list_array(self._band_keys(minima)),
            "signature": _to_list_array(self._packed(minima)),
        }
        return pa.StructArray.from_arrays(fields.values(), fields)

    def _band_keys(self, minima: np.ndarray) -> np.ndarray:
        keys = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.band_rows):
            keys = mix64(keys + minima[:, row :: self.band_rows])
        return keys

    def _packed(self, minima: np.ndarray) -> np.ndarray:
        """Pack minima into word-aligned bit planes (bit 0, then bit 1, ...), so one OR finds the minima that differ."""
        padded = np.pad(minima, ((0, 0), (0, -self.n_minima % 64)))
        return np.hstack(
            [np.packbits(padded & (1 << bit), axis=1) for bit in range(self.bits)]
        ).view(np.uint64)


def min_symmetric_difference(left_col: str, right_col: str) -> Column:
    """Return a lower bound on the size of two sets' symmetric difference: the Hamming distance of their parity bitmaps.

    A bitmap twice as long as the other is XOR-folded in half. Returns 0 if the bitmaps are not comparable.
    """
    n_words_sql = f"least(size({left_col}), size({right_col}))"
    xor_sql = f"{left_col}[i] ^ {right_col}[i] ^ coalesce(get({left_col}, i + {n_words_sql}), get({right_col}, i + {n_words_sql}), 0)"
    distance_sql = f"aggregate(sequence(0, {n_words_sql} - 1), 0, (bits, i) -> bits + bit_count({xor_sql}))"
    return expr(
        f"if(array_size({left_col}) / array_size({right_col}) BETWEEN 0.5 AND 2, {distance_sql}, 0)"
    )


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(
        matrix.view(np.int64).ravel(), matrix.shape[1]
    ).cast(pa.list_(pa.int64()))
