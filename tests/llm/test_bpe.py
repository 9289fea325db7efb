"""Test BPE encoding and decoding against the tokenizers library as the reference implementation."""

import hashlib
import os
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cabledger.llm import bpe, queries
from cabledger.llm.merge_trees import REMOVED_TOKEN, MergeTable
from cabledger.sources.tables import create_small_df
from tests.compare import plan_of, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_prose,
    read_sample_texts,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return queries.read_vocabulary()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.lists(st.integers(0, 2), max_size=20), st.sampled_from([1, 1, 3, 20])
        ),
        max_size=6,
    ),
    st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6)), unique=True),
)
def test_merge_table_merges_leftmost_lowest_rank_pair_first(patterns, pairs):
    pretokens = [pattern * repeats for pattern, repeats in patterns]
    ranks = {pair: rank for rank, pair in enumerate(pairs)}
    offsets = np.cumsum([0, *map(len, pretokens)])
    merged = MergeTable([(*pair, 3 + rank) for pair, rank in ranks.items()]).apply(
        np.array(sum(pretokens, []), int), offsets
    )
    for ids, start, end in zip(pretokens, offsets, offsets[1:]):
        while candidates := [
            (ranks[pair], index)
            for index, pair in enumerate(zip(ids, ids[1:]))
            if pair in ranks
        ]:
            rank, index = min(candidates)
            ids[index : index + 2] = [3 + rank]
        assert [id_ for id_ in merged[start:end] if id_ != REMOVED_TOKEN] == ids


def test_edge_case_and_long_texts_match_reference_and_round_trip(
    spark, vocabulary, tokenizer
):
    special_token_texts = [
        "<|endoftext|>",
        "a \n <|endoftext|> b<|endoftext|><|endoftext|>'s",
        "<|endoftext",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *special_token_texts,
        "ab" * 40_000,
        " " * 5000,
        generate_prose(1, 200_000),
    ]
    rows_by_id = collect_by_id(
        bpe.decode(
            bpe.encode(make_documents_df(spark, enumerate(texts)), vocabulary),
            vocabulary,
        )
    )
    for doc_id, text in enumerate(texts):
        assert (
            rows_by_id[doc_id].token_ids
            == tokenizer.encode(text or "", add_special_tokens=False).ids
        )
        assert rows_by_id[doc_id].decoded == (text or "")


def test_encoding_of_scripts_without_spaces_matches_reference(
    spark, vocabulary, tokenizer
):
    rng = np.random.default_rng(0)
    lengths = [*rng.integers(1, 400, 300), *rng.integers(400, 5000, 5)]
    texts = [
        "".join(map(chr, rng.integers(0x3041, 0x3094, length))) + "。"
        for length in lengths
    ]
    rows_by_id = collect_by_id(
        bpe.encode(make_documents_df(spark, enumerate(texts)).coalesce(1), vocabulary)
    )
    for doc_id, expected in enumerate(
        tokenizer.encode_batch(texts, add_special_tokens=False)
    ):
        assert rows_by_id[doc_id].token_ids == expected.ids


def test_pretokenization_matches_reference_across_code_points(
    spark, vocabulary, tokenizer
):
    characters = [
        chr(code_point)
        for code_point in range(0x34000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f"{character}'s " for character in characters[start::16])
        for start in range(16)
    ]
    rows_by_id = collect_by_id(
        bpe.encode(make_documents_df(spark, enumerate(texts)), vocabulary)
    )
    for doc_id, expected in enumerate(
        tokenizer.encode_batch(texts, add_special_tokens=False)
    ):
        assert hash(tuple(rows_by_id[doc_id].token_ids)) == hash(tuple(expected.ids))


def test_decoding_of_malformed_token_ids_matches_reference(
    spark, vocabulary, tokenizer
):
    truncated_ids = tokenizer.encode("a😀").ids[:-1]
    id_lists = [truncated_ids, [64, 60_000, 65], [64, None, -1, 65], [], None]
    decoded_df = bpe.decode(
        create_small_df(spark, enumerate(id_lists), "doc_id int, token_ids array<int>"),
        vocabulary,
    )
    assert collect_sorted(decoded_df, "doc_id", "decoded") == list(
        enumerate([tokenizer.decode(truncated_ids), "ab", "ab", "", ""])
    )


def test_preserves_rows_and_extra_columns(spark, vocabulary):
    docs = with_conflicting_columns(
        make_documents_df(spark, [(1, "a"), (1, "a"), (None, "b")]),
        "token_ids",
        "fields",
    )
    assert collect_sorted(bpe.encode(docs, vocabulary)) == [
        (None, "b", [65], "mine"),
        *[(1, "a", [64], "mine")] * 2,
    ]
    assert (
        bpe.decode(
            bpe.encode(make_documents_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        bpe.Vocabulary.from_file(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_sample_digests_match_reference_without_shuffle(spark, sample_base, tokenizer):
    expected = []
    for doc_id, text in read_sample_texts(sample_base).items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        hash_inputs = (
            ",".join(map(str, ids)),
            tokenizer.decode(ids, skip_special_tokens=False),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    result_df = queries.token_round_trip(spark, sample_base)
    assert "Exchange" not in plan_of(result_df)
    assert collect_sorted(result_df) == sorted(expected)
