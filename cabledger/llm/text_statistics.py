"""Text statistics used by the quality rules and the quality classifier."""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, log, sqrt

from cabledger.llm.batches import (
    make_batch_udf,
    flatten_bytes,
    split_words,
    text_or_empty,
    with_struct_fields,
)

SYMBOLS = "#*$%&|<>"

_CHARACTER_CLASSES = {
    "n_symbols": SYMBOLS,
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_punctuation": "".join(
        char for char in string.punctuation if char not in SYMBOLS
    ),
}
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_repeat_words",
    "n_dup_lines",
    "dup_line_chars",
    *_CHARACTER_CLASSES,
)


def with_text_counts(docs_df: DataFrame) -> DataFrame:
    """Add ``COUNT_COLUMNS``, computed over the full ``text``. All counts are 0 for null or empty text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_repeat_words``
    counts the words in trigrams that occur more than once in the text. ``n_dup_lines`` counts the
    non-blank lines that duplicate an earlier line, and ``dup_line_chars`` counts their word characters.
    """
    counts_udf = make_batch_udf(
        _count_batch,
        f"struct<{', '.join(f'{name}: bigint' for name in COUNT_COLUMNS)}>",
    )
    return with_struct_fields(docs_df, counts_udf(text_or_empty()))


def shape_statistics() -> dict[str, Column]:
    """Return length-normalised ratios of the counts, transformed to roughly stabilise their variance."""

    def sqrt_ratio(numerator_col: str, denominator_col: str = "word_chars") -> Column:
        return sqrt(col(numerator_col) / greatest(denominator_col, lit(1)))

    return {
        "word_length": log((col("word_chars") + 1) / (col("n_words") + 1)),
        "symbols": sqrt_ratio("n_symbols"),
        "capitals": sqrt_ratio("n_capitals"),
        "digits": sqrt_ratio("n_digits"),
        "punctuation": sqrt_ratio("n_punctuation"),
        "repeated_lines": sqrt_ratio("dup_line_chars"),
        "repeated_words": sqrt_ratio("n_repeat_words", "n_words"),
    }


def _count_batch(texts: pa.Array) -> pa.Array:
    counts = _word_counts(texts) | _line_counts(texts) | _character_counts(texts)
    return pa.StructArray.from_arrays(
        [counts[name].astype(np.int64) for name in COUNT_COLUMNS], COUNT_COLUMNS
    )


def _word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words, row_ids = split_words(texts)
    word_ids = words.indices.to_numpy()
    vocab_size = len(words.dictionary)
    # Factorise the (row, word, word) bigrams first so each trigram key fits in 64 bits without collisions.
    starts = np.flatnonzero(row_ids[:-2] == row_ids[2:])
    bigram_ids = pd.factorize(
        (row_ids[starts] * vocab_size + word_ids[starts]) * vocab_size
        + word_ids[starts + 1]
    )[0]
    repeat_starts = starts[
        pd.Series(bigram_ids * vocab_size + word_ids[starts + 2])
        .duplicated(keep=False)
        .to_numpy()
    ]
    repeat_mask = np.zeros(len(word_ids), bool)
    repeat_mask[repeat_starts[:, None] + np.arange(3)] = True
    return {
        "n_words": np.bincount(row_ids, minlength=len(texts)),
        "word_chars": np.bincount(
            row_ids, pc.utf8_length(words.dictionary).to_numpy()[word_ids], len(texts)
        ),
        "n_repeat_words": np.bincount(row_ids[repeat_mask], minlength=len(texts)),
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    row_ids = pc.list_parent_indices(line_lists).to_numpy()
    dup_mask = (
        pd.Series(row_ids * len(lines) + lines.dictionary_encode().indices.to_numpy())
        .duplicated()
        .to_numpy()
    )
    char_counts = pc.utf8_length(
        pc.replace_substring_regex(lines.filter(dup_mask), r"[ \t-\r]+", "")
    ).to_numpy()
    return {
        "n_dup_lines": np.bincount(row_ids[dup_mask], char_counts > 0, len(texts)),
        "dup_line_chars": np.bincount(row_ids[dup_mask], char_counts, len(texts)),
    }


def _character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    class_by_byte = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES.values(), 1):
        class_by_byte[list(characters.encode())] = class_id
    text_bytes, offsets = flatten_bytes(texts)
    class_ids = class_by_byte[text_bytes]
    return {
        name: np.diff(np.searchsorted(np.flatnonzero(class_ids == class_id), offsets))
        for class_id, name in enumerate(_CHARACTER_CLASSES, 1)
    }
