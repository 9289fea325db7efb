"""Bin packing matches naive best-fit decreasing; shards are balanced, have contiguous slots and never split a group."""

import random
import zlib
from bisect import bisect_right
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cabledger.llm import queries
from cabledger.llm.bin_packing import best_fit_decreasing, pack_into
from cabledger.llm.sharding import assign_shards, write_shards
from cabledger.sources.tables import create_small_df
from tests.compare import sort_rows, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    read_sample_texts,
    with_conflicting_columns,
)

item_sizes = st.lists(st.integers(1, 60), max_size=120)


def histogram(sizes):
    return sorted(Counter(sizes).items(), reverse=True)


def get_bin_assignments(packing, n_items):
    return [
        packing.bins[bisect_right(packing.first_items, item) - 1]
        for item in range(n_items)
    ]


@given(item_sizes, st.integers(1, 100))
def test_packing_matches_naive_best_fit_decreasing(sizes, capacity):
    remaining_capacities, expected = [], []
    for size in sorted(sizes, reverse=True):
        candidates = [
            (remaining, bin_id)
            for bin_id, remaining in enumerate(remaining_capacities)
            if remaining >= size
        ]
        if not candidates:
            remaining_capacities.append(capacity)
        expected.append(
            min(candidates)[1] if candidates else len(remaining_capacities) - 1
        )
        remaining_capacities[expected[-1]] -= size
    packing = best_fit_decreasing(histogram(sizes), capacity)
    assert (get_bin_assignments(packing, len(sizes)), packing.n_bins) == (
        expected,
        len(remaining_capacities),
    )


@given(item_sizes, st.integers(1, 10))
def test_requested_bin_count_is_never_exceeded(sizes, n_bins):
    assert all(
        0 <= bin_id < n_bins
        for bin_id in get_bin_assignments(
            pack_into(histogram(sizes), n_bins), len(sizes)
        )
    )


def test_tree_stays_shallow_when_bins_are_inserted_in_sorted_order():
    assert best_fit_decreasing(histogram(range(1, 10_000)), 10_000).n_bins == 5000


def test_oversized_item_is_isolated_and_other_bins_are_balanced():
    rng = random.Random(1)
    sizes = sorted([10**7, *(rng.randint(1, 1000) for _ in range(5000))], reverse=True)
    loads = Counter()
    for size, bin_id in zip(
        sizes, get_bin_assignments(pack_into(histogram(sizes), 8), len(sizes))
    ):
        loads[bin_id] += size
    assert (
        loads.pop(0) == 10**7
        and len(loads) == 7
        and max(loads.values()) < 1.001 * min(loads.values())
    )


def test_packs_shards_by_custom_group_and_size_columns(spark):
    rows = [
        ("a", 4),
        ("a", 3),
        ("b", 6),
        (None, 2),
        (None, 2),
        ("", 2),
        ("c", None),
        ("d", 25),
    ]
    docs_df = create_small_df(
        spark,
        ((n, *row) for n, row in enumerate(rows)),
        "doc_id int, site string, size int",
    )
    assigned_df = assign_shards(
        docs_df, capacity=10, group=col("site"), size=col("size")
    )
    assert collect_sorted(assigned_df.select("shard", "site").distinct()) == [
        (0, "d"),
        (1, ""),
        (1, "a"),
        (1, "c"),
        (2, None),
        (2, "b"),
    ]
    with pytest.raises(ValueError, match="either"):
        assign_shards(docs_df, capacity=10, n_shards=2)


def test_edge_case_rows_and_skewed_group_are_written_in_slot_order(
    spark, tmp_path, no_broadcast
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 100_000), *["copy"] * 600]),
        (None, "copy"),
        (3, "one"),
        (3, "one"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows),
        "shard",
        "slot",
        "size",
        "file",
        "group_key",
        "_salt",
        "_metadata",
    )
    written_rows = write_shards(
        assign_shards(docs_df, n_shards=4, piece_size=100_000), str(tmp_path / "shards")
    ).collect()
    assert sort_rows((row.doc_id, row.text) for row in written_rows) == sort_rows(rows)
    assert {row.shard for row in written_rows if row.text == "copy"} == {1} and {
        row.file for row in written_rows
    } == {"mine"}
    assert len({row.piece for row in written_rows if row.text == "copy"}) > 1
    for shard in range(4):
        files = sorted(
            Path(tmp_path, "shards", f"shard={shard}").glob("piece=?/*.parquet")
        )
        ids = [
            doc_id
            for file in files
            for doc_id in pq.read_table(file)["doc_id"].to_pylist()
        ]
        assert sort_rows(
            (row.slot, row.doc_id) for row in written_rows if row.shard == shard
        ) == list(enumerate(ids))


def test_handles_empty_input(spark, tmp_path):
    assert (
        write_shards(
            assign_shards(make_documents_df(spark, []), n_shards=3),
            str(tmp_path / "shards"),
        ).collect()
        == []
    )


def test_sample_documents_are_balanced_across_all_shards(spark, sample_base):
    texts = read_sample_texts(sample_base)
    assignments = queries.balanced_shards(spark, sample_base).collect()
    loads = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in assignments:
        data = (texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32, row.law, row.grown_shard) == (
            len(data) + 8,
            zlib.crc32(data),
            "bytes",
            None,
        )
        loads[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[data].add(row.shard)
    assert sorted(row.doc_id for row in assignments) == sorted(texts)
    assert sorted(loads) == list(range(24)) and max(loads.values()) < 1.01 * min(
        loads.values()
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())
