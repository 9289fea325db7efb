"""Test the quality classifier's components against their definitions and its accuracy on held-out labels."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from cabledger.llm import queries
from cabledger.llm.quality_classifier import (
    FourierFeatures,
    fit_quality_model,
    fit_isotonic_blocks,
    score_quality,
)
from cabledger.llm.text_statistics import with_text_counts
from cabledger.sources.tables import create_small_df, get_table_path
from tests.compare import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, quality int")


def test_fourier_feature_dot_products_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 4.0])
    features = FourierFeatures.draw(bandwidths, 20_000, seed=0)(pa.array(list(points)))[
        :, :-1
    ]
    kernel = np.exp(-0.5 * (((points[:, None] - points) / bandwidths) ** 2).sum(axis=2))
    np.testing.assert_allclose(features @ features.T, kernel, atol=0.03)


@given(st.lists(st.integers(0, 9), min_size=1, max_size=12))
def test_pool_adjacent_violators_matches_isotonic_regression(values):
    blocks = fit_isotonic_blocks(np.array([(x, y, 1.0) for x, y in enumerate(values)]))
    expected = [
        max(
            min(np.mean(values[low : high + 1]) for high in range(index, len(values)))
            for low in range(index + 1)
        )
        for index in range(len(values))
    ]
    np.testing.assert_allclose(
        np.repeat(blocks[:, 1], blocks[:, 2].astype(int)), expected
    )


def test_learns_nonlinear_boundary_despite_null_duplicate_and_unmatched_labels(spark):
    lengths = {doc_id: (5, 80, 1500)[doc_id % 3] + doc_id % 4 for doc_id in range(120)}
    rows = [
        (doc_id, generate_prose(doc_id, length)) for doc_id, length in lengths.items()
    ]
    counts_df = with_text_counts(
        make_documents_df(
            spark,
            [
                *rows,
                rows[0],
                *(
                    (None, text)
                    for text in [*EDGE_CASE_TEXTS, generate_prose(0, 200_000)]
                ),
            ],
        )
    )
    train_labels = [(doc_id, int(doc_id % 3 == 1)) for doc_id in range(90)]
    model = fit_quality_model(
        counts_df,
        labels(
            spark, [*train_labels, train_labels[0], (91, None), (None, 1), (999, 0)]
        ),
    )
    scores = collect_sorted(
        score_quality(with_conflicting_columns(counts_df, "score", "vector"), model),
        "doc_id",
        "score",
    )
    assert len(scores) == 121 + len(EDGE_CASE_TEXTS) + 1 and all(
        0 <= score <= 1 for _, score in scores
    )
    assert [score > 0.5 for _, score in scores[-30:]] == [
        doc_id % 3 == 1 for doc_id in range(90, 120)
    ]


def test_handles_no_labels_single_label_and_empty_input(spark):
    counts_df = with_text_counts(make_documents_df(spark, [(1, "a"), (2, None)]))
    assert collect_sorted(
        score_quality(counts_df, fit_quality_model(counts_df, labels(spark, []))),
        "score",
    ) == [(0.5,), (0.5,)]
    assert collect_sorted(
        score_quality(counts_df, fit_quality_model(counts_df, labels(spark, [(1, 1)]))),
        "score",
    ) == [(1.0,), (1.0,)]
    empty_df = with_text_counts(make_documents_df(spark, []))
    assert (
        score_quality(
            empty_df, fit_quality_model(empty_df, labels(spark, [(1, 1)]))
        ).collect()
        == []
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_base, tmp_path):
    predictions = collect_by_id(queries.quality_scores(spark, sample_base))
    label_rows = pq.read_table(get_table_path(sample_base, "labels")).to_pylist()
    held_out = [label for label in label_rows if predictions[label["doc_id"]].held_out]
    assert (
        np.mean(
            [
                predictions[label["doc_id"]].predicted == label["quality"]
                for label in held_out
            ]
        )
        > 0.95
    )

    for label in held_out:
        label["quality"] = 1 - label["quality"]
    pq.write_table(pa.Table.from_pylist(label_rows), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(
            get_table_path(sample_base, "documents"), columns=["doc_id", "text"]
        ),
        tmp_path / "documents.parquet",
    )
    rerun_predictions = collect_by_id(queries.quality_scores(spark, str(tmp_path)))
    np.testing.assert_allclose(
        [rerun_predictions[doc_id].score for doc_id in predictions],
        [row.score for row in predictions.values()],
        atol=1e-6,
    )
