"""Test text counts against a Python reference, outlier-robust covariance estimation and quality filtering."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from cabledger.llm import queries, robust_covariance
from cabledger.llm.quality_rules import evaluate_quality, filter_by_quality
from cabledger.llm.robust_covariance import chi_squared_quantile, fit_estimates
from cabledger.llm.text_statistics import with_text_counts
from cabledger.sources.tables import create_small_df, read_raw_table
from tests.compare import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    read_sample_texts,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"


def compute_reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def format_as_table(text):
    """Insert pipe separators between words to simulate low-quality text."""
    return text.replace(" ", " | ")


def test_text_counts_match_python_reference(spark, sample_base):
    edge_cases = [
        *EDGE_CASE_TEXTS,
        "a b",
        "c a b",
        "c",
        "a a a a",
        generate_prose(1, 300_000),
    ]
    texts = read_sample_texts(sample_base) | dict(enumerate(edge_cases, 10**6))
    counts_df = with_text_counts(
        make_documents_df(spark, texts.items())
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    assert collect_sorted(
        counts_df,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ) == [
        (doc_id, *compute_reference_counts(text or ""))
        for doc_id, text in sorted(texts.items())
    ]


@pytest.mark.parametrize(
    ("probability", "degrees", "tabled"),
    [(0.95, 1, 3.841), (0.5, 2, 1.386), (0.999, 7, 24.322)],
)
def test_chi_squared_quantiles(probability, degrees, tabled):
    assert chi_squared_quantile(probability, degrees) == pytest.approx(tabled, abs=1e-3)


def test_full_data_refinement_is_robust_to_outliers_and_duplicates(spark, monkeypatch):
    monkeypatch.setattr(robust_covariance, "START_POINTS", 40)
    rng = np.random.default_rng(1)
    covariance = np.array([[100.0, 60.0], [60.0, 100.0]])
    inliers = rng.multivariate_normal([5, -5], covariance, 6000)
    contaminated = [
        *inliers,
        *rng.normal([80, -80], 5, (2000, 2)),
        *[np.array([-90.0, 90.0])] * 9000,
    ]
    rows = (
        [(1, list(point)) for point in inliers]
        + [(2, list(point)) for point in contaminated]
        + [(3, [7.0, 7.0])]
    )
    estimates = collect_sorted(
        fit_estimates(
            create_small_df(spark, rows, "pool bigint, vector array<double>"), 2, 0.6
        )
    )
    np.testing.assert_allclose(
        [centre for _, centre, *_ in estimates], [[5, -5], [5, -5], [7, 7]], atol=1.5
    )
    np.testing.assert_allclose(
        np.linalg.inv(np.reshape(estimates[0][2], (2, 2))), covariance, rtol=0.25
    )


def test_detects_outliers_per_source_with_language_fallback(spark):
    rows = [(n, generate_prose(n, 60 + 9 * n), "en", "books") for n in range(100)]
    rows += [
        (n, format_as_table(generate_prose(n, 200)), "en", None)
        for n in range(100, 135)
    ]
    rows += [
        (200, format_as_table(generate_prose(200, 200)), "en", "books"),
        (201, generate_prose(201, 200), "en", None),
    ]
    rows += [
        (202, generate_prose(202, 200).upper(), "en", "tiny"),
        (203, generate_prose(203, 200), "en", "tiny"),
    ]
    rows += [
        (204, generate_prose(204, 200).upper(), None, None),
        (205, generate_prose(205, 100_000), None, None),
    ]
    rows += [
        (206, generate_prose(206, 49), "en", "books"),
        (207, "again and " * 50, "en", "books"),
        (208, None, "en", "books"),
    ]
    quality_df = evaluate_quality(create_small_df(spark, rows, DOCUMENT_SCHEMA))
    assert collect_sorted(quality_df.filter("NOT kept"), "doc_id", "base_failed") == [
        (200, False),
        (201, False),
        (202, False),
        (204, False),
        (206, True),
        (207, True),
        (208, True),
    ]


def test_drops_mildly_corrupted_prose_and_keeps_short_clean_texts(spark):
    clean_texts = {n: generate_prose(n, 50 + 7 * n) for n in range(100)}
    # Synthetic cases: clean prose with a year, then merged words, split words and text that is one-third digits.
    clean_texts[100] = f"{generate_prose(100, 60)} In 1984."
    corrupted_texts = {
        200: re.sub(r" (\S+ \S+ \S+)", r"\1", generate_prose(200, 600)),
        201: re.sub(r"(\w{5})(?=\w)", r"\1 ", generate_prose(201, 600)),
        202: re.sub(r"(\S\s*\S\s*)[a-z]", r"\g<1>7", generate_prose(202, 300)),
    }
    docs = create_small_df(
        spark,
        [
            (n, text, "en", "books")
            for n, text in (clean_texts | corrupted_texts).items()
        ],
        DOCUMENT_SCHEMA,
    )
    assert collect_sorted(
        evaluate_quality(docs).filter("NOT kept"), "doc_id", "base_failed"
    ) == [(n, False) for n in corrupted_texts]
    assert collect_sorted(filter_by_quality(docs), "doc_id") == [
        (n,) for n in clean_texts
    ]


def test_variance_floor_applies_only_to_near_constant_features(spark):
    rows = [
        (1, [float(value), 3.0, 0.2 * (n % 4 == 0)])
        for n, value in enumerate(np.linspace(9.5, 10.5, 200))
    ]
    estimate = fit_estimates(
        create_small_df(spark, rows, "pool bigint, vector array<double>"), 3, 0.9
    ).first()
    variances = np.diag(np.linalg.inv(np.reshape(estimate.inverse, (3, 3))))
    np.testing.assert_allclose(variances, [1 / 12, 1, 1], atol=0.03)
    assert estimate.floored == [False, True, True]


def test_handles_small_corpus_null_and_duplicate_ids_column_collisions_and_empty_input(
    spark,
):
    valid_rows = [
        (1, generate_prose(1, 50), "en", "a"),
        (1, generate_prose(1, 50), "en", "a"),
        (None, generate_prose(2, 50), None, None),
    ]
    docs = with_conflicting_columns(
        create_small_df(
            spark,
            [*valid_rows, (1, "short", "en", "a"), (None, "", None, None)],
            DOCUMENT_SCHEMA,
        ),
        "content",
        "kept",
    )
    assert collect_sorted(filter_by_quality(docs), "doc_id", "content", "kept") == [
        (None, "mine", "mine"),
        *[(1, "mine", "mine")] * 2,
    ]
    assert evaluate_quality(create_small_df(spark, [], DOCUMENT_SCHEMA)).collect() == []


def test_sample_quality_results_match_labels(spark, sample_base):
    quality_df = queries.quality_verdicts(spark, sample_base).join(
        read_raw_table(spark, sample_base, "labels"), "doc_id"
    )
    pass_rate_by_label = dict(
        quality_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
        .collect()
    )
    assert pass_rate_by_label[1] > 0.99 and pass_rate_by_label[0] < 0.05
