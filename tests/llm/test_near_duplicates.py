"""Test near-duplicate clustering against brute-force pairwise comparison."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from cabledger.crosscheck import load_crosscheck_sql
from cabledger.llm import near_duplicates, queries
from cabledger.llm.batches import make_row_udf
from cabledger.llm.components import connected_components
from cabledger.llm.minhash import MinHash
from cabledger.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from cabledger.sources.tables import create_small_df
from tests.compare import assert_same_rows, query_duckdb, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    read_sample_texts,
    with_conflicting_columns,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def find_component_roots(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return {node: min(members) for node, members in components.items()}


def brute_force_near_duplicates(texts):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }
    roots = find_component_roots(
        shingle_sets,
        [
            (a, b)
            for a, b in pairs
            if 100 * len(shingle_sets[a] & shingle_sets[b])
            >= 75 * len(shingle_sets[a] | shingle_sets[b])
        ],
    )
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingle_sets
    )


def make_number_text(start, stop):
    return " ".join(map(str, range(start, stop)))


@pytest.mark.parametrize("bits", [1, 4])
def test_corrected_jaccard_estimate_is_unbiased_with_expected_standard_error(
    spark, bits
):
    minhash = MinHash(shingle_words=1, bands=25, bits=bits)
    text_pairs = [
        (
            make_number_text(start, start + 150),
            make_number_text(start + 50, start + 200),
        )
        for start in range(0, 100_000, 200)
    ]
    sketches_df = create_small_df(spark, text_pairs, "a string, b string").select(
        *(minhash.sketch(col(name)).alias(name) for name in "ab")
    )
    estimates = np.array(
        sketches_df.select(minhash.estimate("a.signature", "b.signature")).collect()
    )
    assert estimates.mean() == pytest.approx(0.5, abs=0.015)
    assert estimates.std() == pytest.approx(minhash.estimate_error(0.5), rel=0.15)


def test_handles_edge_cases_long_texts_transitive_matches_and_threshold_boundary(spark):
    boundary_texts = [
        make_number_text(0, 11),
        make_number_text(1, 12),
        make_number_text(100, 110),
        make_number_text(101, 111),
    ]
    chained_texts = [
        make_number_text(start, start + 104) for start in range(1400, 1000, -14)
    ]
    long_text = generate_prose(1, 200_000)
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                "one TWO three",
                "ÜNÏCÖDÉ",
                *boundary_texts,
                *chained_texts,
                long_text,
                long_text[9000:],
            ],
            -7,
        )
    )
    assert collect_sorted(
        find_near_duplicate_clusters(make_documents_df(spark, texts.items()))
    ) == brute_force_near_duplicates(texts)


def test_oversized_lsh_buckets_lose_no_matches(spark, monkeypatch, no_broadcast):
    monkeypatch.setattr(near_duplicates, "DRAWN_MEMBERS", 2)
    monkeypatch.setattr(near_duplicates, "TILE_SIDE", 16)
    rng = random.Random(2)
    variants = [
        " ".join(
            f"x{rng.random()}" if rng.random() < 0.025 else str(n) for n in range(200)
        )
        for _ in range(200)
    ]
    suffixes = [
        make_number_text(start, start + rng.randrange(5, 40))
        for start in rng.choices(range(10_000, 13_000, 10), k=200)
    ]
    texts = dict(
        enumerate(
            [
                *variants,
                *(f"{make_number_text(500, 570)} {suffix}" for suffix in suffixes),
                *[variants[0]] * 200,
            ]
        )
    )
    assert collect_sorted(
        find_near_duplicate_clusters(make_documents_df(spark, texts.items()))
    ) == brute_force_near_duplicates(texts)


def test_connected_components_of_path_and_star_graphs_across_partitions(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    path = random.Random(3).sample(range(-300, 300), 600)
    edges = [
        *zip(path, path[1:]),
        *((9999, leaf) for leaf in range(1000, 1300)),
        (5000, 5001),
        (5001, 5000),
        (6000, 6000),
    ]
    components_df = connected_components(
        create_small_df(spark, edges, "a bigint, b bigint").repartition(4),
        edges_per_task=300,
    )
    assert collect_sorted(components_df) == sorted(
        find_component_roots({node for edge in edges for node in edge}, edges).items()
    )


def test_handles_null_and_duplicate_ids_column_collisions_and_empty_input(spark):
    rows = [
        (None, "a b"),
        (None, "a b"),
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (2, "A B"),
        (3, None),
        (4, None),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(
            make_documents_df(spark, rows), "kept", "row", "n_rows"
        )
    )
    assert collect_sorted(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "mine") for doc_id in (None, None, 1, 3, 4)
    ]
    assert find_near_duplicate_clusters(make_documents_df(spark, [])).collect() == []


def test_sample_documents_match_brute_force_and_sql(spark, sample_base):
    result_df = queries.near_duplicate_components(spark, sample_base)
    assert collect_sorted(result_df) == brute_force_near_duplicates(
        read_sample_texts(sample_base)
    )
    assert_same_rows(
        result_df,
        query_duckdb(load_crosscheck_sql("near_duplicate_components"), sample_base),
    )


def test_duplicate_rows_do_not_add_comparisons(spark):
    comparison_count = spark.sparkContext.accumulator(0)

    def count_comparison(text):
        comparison_count.add(1)
        return text

    class CountingMinHash(MinHash):
        def similar(self, text, other, percent):
            return super().similar(
                make_row_udf(count_comparison, "string")(text), other, percent
            )

    rows = [
        (1, generate_prose(1, 200)),
        (2, generate_prose(1, 200) + " The end."),
    ] * 100
    clusters_df = find_near_duplicate_clusters(
        make_documents_df(spark, rows), minhash=CountingMinHash()
    )
    assert (
        collect_sorted(clusters_df, "doc_id", "component_id")
        == [(1, 1)] * 100 + [(2, 1)] * 100
    )
    assert comparison_count.value == 1
