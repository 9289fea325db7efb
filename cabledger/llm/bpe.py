"""Byte-level BPE encoding and decoding, using a segment tree to select merges. Neither requires a shuffle."""

from __future__ import annotations

import json
import re
import string
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from cabledger.llm.batches import (
    BATCH_BYTES,
    make_batch_udf,
    lengths_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    text_or_empty,
    with_struct_fields,
)
from cabledger.llm.merge_trees import REMOVED_TOKEN, MergeTable

# Pattern that byte-level tokenizers use to split text into pre-tokens. Merges never cross pre-token boundaries.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class Vocabulary:
    """A trained byte-level BPE model. Its size depends on the tokenizer file, not on the corpus."""

    token_bytes: Sequence[bytes]
    byte_ids: Sequence[int]
    merges: MergeTable
    special_ids: Mapping[str, int]

    @classmethod
    def from_file(cls, path: str | Path) -> Vocabulary:
        """Read a JSON file of the ``tokenizers`` library; any but a plain byte-level BPE raises ValueError."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            id_: bytes(map(char_to_byte.get, token))
            for token, id_ in vocab.items()
            if token not in special_ids
        }
        id_to_bytes |= {id_: token.encode() for token, id_ in special_ids.items()}
        return cls(
            token_bytes=[
                id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 1)
            ],
            byte_ids=[vocab[char] for char in alphabet],
            merges=MergeTable(
                [
                    (vocab[left], vocab[right], vocab[left + right])
                    for left, right in merges
                ]
            ),
            special_ids=special_ids,
        )


def encode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row's full ``text`` into a ``token_ids`` column.

    Null or empty text yields an empty array. Special tokens in the text map to their ids; none are inserted.
    Rows are encoded independently, so duplicates are kept and other columns do not affect the result.
    """
    encode_udf = make_batch_udf(
        _Encoder(vocabulary).encode_batch, "array<int>", BATCH_BYTES
    )
    return docs_df.withColumn("token_ids", encode_udf(text_or_empty()))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids``, including special tokens, into a ``decoded`` column.

    A null array yields an empty string. Null and unknown ids are skipped. Invalid UTF-8,
    such as a truncated multi-byte character, is replaced with U+FFFD.
    """
    return df.withColumn(
        "decoded",
        make_batch_udf(_Decoder(vocabulary).decode_batch, "string")("token_ids"),
    )


def encode_with_round_trip_check(
    docs_df: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Like ``encode``, but also add ``round_trip_ok`` (whether the ids decode to the text) in one Python worker."""
    encoder = _Encoder(vocabulary)
    decoder = _Decoder(vocabulary)

    def encode_and_verify(texts: pa.Array) -> pa.Array:
        ids = encoder.encode_batch(texts)
        round_trip_ok = pc.equal(decoder.decode_batch(ids), texts)
        return pa.StructArray.from_arrays(
            [ids, round_trip_ok], ["token_ids", "round_trip_ok"]
        )

    round_trip_udf = make_batch_udf(
        encode_and_verify,
        "struct<token_ids: array<int>, round_trip_ok: boolean>",
        BATCH_BYTES,
    )
    return with_struct_fields(docs_df, round_trip_udf(text_or_empty()))


class _Decoder:
    def __init__(self, vocabulary: Vocabulary) -> None:
        self._spellings = pa.array([*vocabulary.token_bytes, b""], pa.large_binary())

    def decode_batch(self, id_lists: pa.Array) -> pa.Array:
        unknown_id = len(self._spellings) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        data, token_offsets = flatten_bytes(
            self._spellings.take(
                np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            )
        )
        texts = unflatten_bytes(
            data,
            token_offsets[
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


class _Encoder:
    """BPE encoder that pre-tokenizes each distinct word and merges each distinct pre-token once per batch."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._byte_ids = np.array(vocabulary.byte_ids)
        self._merges = vocabulary.merges
        self._special_ids = vocabulary.special_ids
        self._is_word_bound = _build_boundary_table(self._special_ids)
        # Use ``tokenizers`` only as a regex engine: other engines' Unicode versions classify letters differently.
        self._pattern = Split(Regex(PRETOKENIZE_PATTERN), "isolated")
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._is_word_bound.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = unflatten_bytes(data, word_offsets).dictionary_encode()
        pretokenized = [
            self._cut(word.decode(errors="replace"))
            for word in words.dictionary.to_numpy(zero_copy_only=False)
        ]
        word_pretokens = pa.array(pretokenized, pa.list_(pa.string()))
        pretokens = word_pretokens.values.dictionary_encode()
        word_token_ids = _concat_lists(
            self._encode_pieces(pretokens.dictionary).take(pretokens.indices),
            word_pretokens.offsets,
        )
        return _concat_lists(
            word_token_ids.take(words.indices),
            np.searchsorted(word_offsets, text_offsets),
        )

    def _cut(self, word: str) -> Sequence[str]:
        """Split ``word`` into pre-tokens, keeping each special token as a separate pre-token."""
        if word.removeprefix(" ").isalpha():
            return (word,)
        pretokens: list[str] = []
        for part in self._specials.split(word):
            if part in self._special_ids:
                pretokens.append(part)
            else:
                pretokens += [
                    pretoken for pretoken, _ in self._pattern.pre_tokenize_str(part)
                ]
        return tuple(pretokens)

    def _encode_pieces(self, pretokens: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(pretokens)
        ids = self._merges.apply(self._byte_ids[data], offsets)
        for token, id_ in self._special_ids.items():
            if (index := pretokens.index(token).as_py()) >= 0:
                ids[offsets[index] : offsets[index + 1]] = REMOVED_TOKEN
                ids[offsets[index]] = id_
        return pa.ListArray.from_arrays(
            lengths_to_offsets(ids != REMOVED_TOKEN)[offsets],
            ids[ids != REMOVED_TOKEN].astype(np.int32),
        )


def _build_boundary_table(special_tokens: Iterable[str]) -> np.ndarray:
    """Build a lookup table of byte pairs that always mark a pre-token boundary, where text is safe to split."""
    characters = [chr(code) for code in range(256)]
    is_letter = np.isin(characters, list(string.ascii_letters))
    may_end_whitespace = np.isin(
        np.arange(256),
        [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
    )
    is_boundary = np.outer(is_letter, ~is_letter & (np.arange(256) < 128))
    is_boundary[~may_end_whitespace, ord(" ")] = True
    for token in map(str.encode, special_tokens):
        is_boundary[list(token[:-1]), list(token[1:])] = False
    return is_boundary


def _concat_lists(
    lists: pa.ListArray, group_offsets: pa.Array | np.ndarray
) -> pa.ListArray:
    """Concatenate the ``lists`` between consecutive ``group_offsets`` into one list per group."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)


def _byte_alphabet() -> list[str]:
    """Return the byte-to-character mapping: visible bytes map to themselves, the rest to U+0100 and up."""
    substitute_codepoints = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(substitute_codepoints)
        )
        for byte in range(256)
    ]


def _validate_byte_level_bpe(config: Mapping) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    checks = {
        "a model other than BPE": model.get("type") != "BPE",
        "a normalizer": config.get("normalizer"),
        "no byte-level pieces": pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        "a prefix space": pre_tokenizer.get("add_prefix_space"),
        "options that change merging": any(map(model.get, unsupported_options)),
        "added tokens that involve spaces": any(
            " " in token["content"]
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in config["added_tokens"]
        ),
    }
    if violations := [message for message, failed in checks.items() if failed]:
        raise ValueError(
            f"not a plain byte-level BPE tokenizer: it has {', '.join(violations)}"
        )
