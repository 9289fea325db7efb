"""Test suffix automaton decontamination against a brute-force n-gram lookup."""

import hashlib
import re
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabledger.crosscheck import load_crosscheck_sql
from cabledger.llm import queries
from cabledger.llm.decontamination import MatchConfig, decontaminate, find_contamination
from cabledger.llm.suffix_automaton import SuffixAutomaton
from cabledger.sources.tables import create_small_df
from tests.compare import assert_same_rows, query_duckdb, plan_of, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_prose,
    read_sample_texts,
    with_conflicting_columns,
)


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def make_brute_force_matcher(items, ngram_size):
    """Build a function that returns the matched positions and benchmark item IDs for a word sequence."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, words in items:
        for start in range(max(1, len(words) - ngram_size + 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + ngram_size])].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))

    def find_matches(words):
        matched_positions, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if tuple(words[start : start + length]) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[
                        tuple(words[start : start + length])
                    ]
        return matched_positions, matched_ids

    return find_matches


def make_benchmark_df(spark, items):
    return create_small_df(spark, items, "item_id bigint, text string")


@settings(max_examples=500)
@given(
    st.lists(st.text("abc", max_size=12), max_size=6),
    st.text("abcd", max_size=40),
    st.integers(1, 5),
)
def test_suffix_automaton_matches_brute_force(items, text, ngram_size):
    passages, matched_ids = SuffixAutomaton(
        enumerate(items), ngram_size
    ).shared_passages(text)
    matched_positions = {
        position for start, end in passages for position in range(start, end)
    }
    assert (matched_positions, matched_ids) == make_brute_force_matcher(
        enumerate(items), ngram_size
    )(text)


@pytest.mark.parametrize("block_words", [250_000, 4000])
def test_edge_case_and_long_inputs_match_brute_force_across_block_sizes(
    spark, block_words
):
    long_item = generate_prose(1, 9000)
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (100, long_item),
        (20, generate_prose(1, 15)),
        (20, generate_prose(1, 15)),
        (None, "no id"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(2, 100_000) + long_item[20_000:40_000].upper(),
        generate_prose(1, 9),
        generate_prose(1, 10),
        "No-ID!",
    ]
    rows_by_id = collect_by_id(
        find_contamination(
            make_documents_df(spark, enumerate(texts)),
            make_benchmark_df(spark, items),
            MatchConfig(10, block_words),
        )
    )
    find_matches = make_brute_force_matcher(
        [(item_id, tokenize(text)) for item_id, text in items], 10
    )
    for doc_id, text in enumerate(texts):
        matched_positions, matched_ids = find_matches(tokenize(text))
        row = rows_by_id[doc_id]
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(tokenize(text)),
            len(matched_positions),
            sorted(map(str, matched_ids - {None})),
        )
        assert tokenize(row.clean_text) == [
            word
            for position, word in enumerate(tokenize(text))
            if position not in matched_positions
        ]


def test_removes_matched_passages_and_drops_mostly_contaminated_documents(spark):
    rows = [
        *[(1, "So, what is É? It is a letter.")] * 2,
        (2, "What is É, then?"),
        (None, None),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "n_hit", "row", "earlier"
    )
    cleaned_df = decontaminate(docs, make_benchmark_df(spark, [(1, "WHAT is É")]))
    assert cleaned_df.columns == docs.columns
    assert collect_sorted(cleaned_df, "doc_id", "text", "n_hit") == [
        (None, None, "mine"),
        *[(1, "So, ? It is a letter.", "mine")] * 2,
    ]


def test_handles_empty_benchmark_and_empty_corpus(spark):
    assert collect_sorted(
        find_contamination(
            make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
        ),
        "n_words",
        "n_hit",
    ) == [(2, 0)]
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )


def test_sample_documents_match_brute_force_and_sql_without_shuffle(spark, sample_base):
    find_matches = make_brute_force_matcher(
        [
            (str(item_id), tokenize(text))
            for item_id, text in read_sample_texts(sample_base, "benchmark").items()
        ],
        10,
    )
    expected = []
    for doc_id, text in read_sample_texts(sample_base).items():
        matched_positions, matched_ids = find_matches(tokenize(text))
        digest = hashlib.sha256(",".join(sorted(matched_ids)).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                len(tokenize(text)),
                len(matched_positions),
                len(matched_ids),
                digest,
                bool(matched_positions),
            )
        )
    result_df = queries.benchmark_contamination(spark, sample_base)
    assert "Exchange" not in plan_of(result_df)
    assert collect_sorted(result_df) == sorted(expected)
    assert_same_rows(
        result_df,
        query_duckdb(load_crosscheck_sql("benchmark_contamination"), sample_base),
    )
