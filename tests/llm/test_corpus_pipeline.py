"""Test that each corpus pipeline stage applies its transformation and leaves other data unchanged."""

import pytest

import corpus_pipeline
from cabledger.llm import bpe, queries
from cabledger.sources.tables import create_small_df, get_table_path
from tests.compare import collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, with_conflicting_columns

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_ITEM = generate_prose(999, 30)


@pytest.fixture
def input_base(spark, tmp_path):
    create_small_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(get_table_path(str(tmp_path), "benchmark"))
    return str(tmp_path)


def test_pipeline_removes_injected_defects(spark, input_base, outputs):
    clean_texts = {doc_id: generate_prose(doc_id, 300) for doc_id in range(40)}
    # Synthetic defects: all caps, too short, a near-duplicate, a leaked benchmark item and an email address.
    dirty_texts = {
        50: generate_prose(50, 300).upper(),
        51: "Too short.",
        52: clean_texts[3] + " The end.",
        53: f"{generate_prose(53, 300)}\n{BENCHMARK_ITEM}",
        54: f"{generate_prose(54, 300)} someone@example.org",
    }
    rows = [
        (doc_id, text, "en", "web", len(text))
        for doc_id, text in (clean_texts | dirty_texts).items()
    ]
    create_small_df(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        get_table_path(input_base, "documents")
    )

    tokens_df = corpus_pipeline.run(spark, input_base, outputs.base)
    texts = dict(
        collect_sorted(
            bpe.decode(tokens_df.filter("round_trip_ok"), queries.read_vocabulary()),
            "doc_id",
            "decoded",
        )
    )
    assert texts.pop(53) == f"{generate_prose(53, 300)}\n."
    pseudonymised = texts.pop(54)
    assert (
        pseudonymised.startswith(generate_prose(54, 300))
        and "@" in pseudonymised
        and "someone" not in pseudonymised
    )
    assert texts == clean_texts
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = spark.read.parquet(outputs.table(name))
        assert stage_df.dtypes == queries.read_documents(spark, input_base).dtypes
        assert stage_df.filter("n_chars <> length(text)").isEmpty()


@pytest.mark.parametrize(
    ("name", "n_kept"),
    [
        ("quality_rules", 3),
        ("near_duplicates", 12),
        ("decontamination", 13),
        ("personal_data", 13),
        ("tokens", 13),
    ],
)
def test_stage_handles_edge_cases_column_collisions_and_empty_input(
    spark, input_base, name, n_kept
):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_prose(1, 100_000)),
        (20, generate_prose(2, 60)),
        (20, generate_prose(2, 60)),
    ]
    base_df = create_small_df(
        spark, [(*row, None, None, None) for row in rows], DOCUMENT_SCHEMA
    )
    docs = with_conflicting_columns(
        base_df,
        "kept",
        "n_words",
        "spans",
        "replaced",
        "others",
        "row",
        "digest",
        "token_ids",
    )
    result_df = stage(spark, docs, input_base)
    assert len(result_df.collect()) == n_kept
    assert name == "tokens" or result_df.dtypes == docs.dtypes
    assert (
        stage(spark, create_small_df(spark, [], DOCUMENT_SCHEMA), input_base).collect()
        == []
    )


@pytest.mark.parametrize("name", ["decontamination", "personal_data"])
def test_rewrite_stage_requires_only_text_column(spark, input_base, name):
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, create_small_df(spark, [("Plain.",)], "Text string"), input_base
    )
    assert (result_df.columns, collect_sorted(result_df)) == (["Text"], [("Plain.",)])
