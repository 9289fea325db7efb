"""Check suffix arrays against a naive sort and span removal against a brute-force sliding window."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cabledger.llm import queries, repeated_spans
from cabledger.llm.anchors import Fingerprinter
from cabledger.llm.repeated_spans import remove_repeated_spans
from cabledger.llm.suffix_array import lcp_array, suffix_array
from tests.compare import plan_of, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_prose,
    read_sample_texts,
    with_conflicting_columns,
)
from tests.test_lost_tasks import fail_first_task_attempt

small_alphabet_bytes = st.lists(st.sampled_from([0, 1, 97, 255]), max_size=200).map(
    bytes
)


def brute_force_remove_spans(texts, width):
    """Map each document ID to its number of removed spans and its remaining bytes."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        removal_mask = np.zeros(len(data), bool)
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                removal_mask[start : start + width] = True
            seen.add(data[start : start + width])
        n_spans = int((np.diff(removal_mask.astype(int), prepend=0) == 1).sum())
        results[doc_id] = (
            n_spans,
            np.frombuffer(data, np.uint8)[~removal_mask].tobytes(),
        )
    return results


def assert_matches_brute_force(spark, texts, width):
    actual = collect_by_id(
        remove_repeated_spans(make_documents_df(spark, texts.items()), width)
    )
    assert {
        doc_id: (len(row.spans), bytes(row.kept)) for doc_id, row in actual.items()
    } == brute_force_remove_spans(texts, width)


@given(st.one_of(small_alphabet_bytes, st.binary(max_size=200)), st.integers(1, 30))
def test_suffixes_are_sorted_to_the_given_depth(text, depth):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data, depth)
    prefixes = [text[start : start + depth] for start in order]
    assert sorted(order) == list(range(len(text)))
    assert prefixes == sorted(prefixes, key=lambda prefix: prefix.ljust(depth, b"\0"))
    for lcp, previous, current in zip(
        lcp_array(data, order, depth)[1:], prefixes, prefixes[1:]
    ):
        assert lcp == max(
            n
            for n in range(min(len(previous), len(current)) + 1)
            if previous[:n] == current[:n]
        )


@given(small_alphabet_bytes, st.integers(1, 20))
def test_equal_windows_have_equal_anchors(text, width):
    anchors, starts = {}, []
    for batch in Fingerprinter(width).segments(text):
        for anchor, start, count, periodic in zip(
            batch["anchor"], batch["start"], batch["n_windows"], batch["periodic"]
        ):
            windows = [
                text[offset : offset + width] for offset in range(start, start + count)
            ]
            assert all(
                anchors.setdefault(window, anchor) == anchor for window in windows
            )
            assert periodic or len(set(windows)) == count
            starts += range(start, start + count)
    assert starts == list(range(len(text) - width + 1))


def test_duplicate_span_must_reach_min_length_within_one_document(spark):
    passage = generate_prose(1, 40).encode()[:100].decode()
    texts = [
        f"<{passage}>",
        f"[{passage}]",
        f"({passage[:99]})",
        passage[:50],
        passage[50:],
    ]
    actual = collect_by_id(
        remove_repeated_spans(make_documents_df(spark, enumerate(texts)))
    )
    assert [list(map(tuple, actual[doc_id].spans)) for doc_id in range(5)] == [
        [],
        [(1, 101)],
        [],
        [],
        [],
    ]
    assert actual[1].kept == b"[]"


def test_edge_case_periodic_and_long_texts_match_brute_force(spark):
    long_text = generate_prose(2, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[70_000:] + "!" + long_text[:90_000],
        "é" * 80_000,
        "abc" * 500 + "x" + "abc" * 40,
    ]
    assert_matches_brute_force(
        spark, {(doc_id - 5) * 10**15: text for doc_id, text in enumerate(texts)}, 100
    )


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"ANCHOR_BYTES": 60, "BLOCK_BYTES": 3000},
        {"COUNTED_SHARE": 1.0, "SEGMENTS_PER_SALT": 5},
    ],
)
def test_finds_all_duplicates_with_skewed_and_salted_anchors(
    spark, monkeypatch, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(repeated_spans, name, value)
    rng = random.Random(3)
    texts = {
        doc_id: "".join(rng.choices("ab", k=rng.randrange(120))) for doc_id in range(80)
    }
    assert_matches_brute_force(
        spark, texts | dict.fromkeys(range(100, 140), texts[7] + texts[8]), 15
    )


def test_task_retries_do_not_change_results(spark):
    texts = {
        doc_id: generate_prose(doc_id, 30) + generate_prose(doc_id % 3, 60)
        for doc_id in range(12)
    }
    actual = collect_by_id(
        remove_repeated_spans(
            fail_first_task_attempt(make_documents_df(spark, texts.items()))
        )
    )
    assert {
        doc_id: (len(row.spans), row.kept) for doc_id, row in actual.items()
    } == brute_force_remove_spans(texts, 100)


def test_handles_null_and_duplicate_ids_conflicting_columns_and_empty_input(spark):
    text = generate_prose(4, 50)
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [(None, text), (1, text), (1, text), (2, text), (2, text)]
        ),
        "items",
        "kept",
    )
    assert collect_sorted(remove_repeated_spans(docs_df), "doc_id", "kept") == [
        (None, text.encode()),
        (1, text.encode()),
        (1, text.encode()),
        (2, b""),
        (2, b""),
    ]
    assert remove_repeated_spans(make_documents_df(spark, [])).collect() == []


def test_sample_documents_are_shuffled_once_and_match_brute_force(
    spark, sample_base, no_broadcast
):
    texts = read_sample_texts(sample_base)
    expected = []
    for doc_id, (n_spans, remaining_bytes) in brute_force_remove_spans(
        texts, 100
    ).items():
        size = len((texts[doc_id] or "").encode())
        expected.append(
            (
                doc_id,
                size,
                size - len(remaining_bytes),
                n_spans,
                hashlib.sha256(remaining_bytes).hexdigest(),
            )
        )
    result_df = queries.repeated_span_removal(spark, sample_base)
    assert collect_sorted(result_df) == expected
    assert "ReusedExchange" in plan_of(result_df, "simple")


def test_duplicate_rows_of_a_document_get_the_same_result(spark):
    passage = generate_prose(1, 40)
    rows = [(1, passage), (2, passage + "!")] * 500
    assert collect_sorted(
        remove_repeated_spans(make_documents_df(spark, rows)), "doc_id", "kept"
    ) == ([(1, passage.encode())] * 500 + [(2, b"!")] * 500)
