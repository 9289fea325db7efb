"""Corpus preprocessing pipeline: quality filtering, near-deduplication, decontamination, PII replacement and BPE.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table
directory. All but the last preserve the input columns and keep ``n_chars`` in sync with the text.
Every stage can run independently on arbitrary rows; empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from cabledger.llm import bpe
from cabledger.llm.decontamination import decontaminate
from cabledger.llm.near_duplicates import drop_near_duplicates
from cabledger.llm.pseudonyms import pseudonymise
from cabledger.llm.quality_rules import filter_by_quality
from cabledger.llm.queries import read_documents, read_vocabulary
from cabledger.sources.tables import read_raw_table
from cabledger.sources.workspace import Outputs


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null or empty), too repetitive, or outliers for their source."""
    return filter_by_quality(docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID row per near-duplicate cluster. Rows with a null ID or no words are always kept."""
    return drop_near_duplicates(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages matching benchmark items and drop mostly contaminated documents. Null text stays null."""
    return _with_rewritten_text(
        docs, lambda df: decontaminate(df, read_raw_table(spark, sf_dir, "benchmark"))
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values. No rows are dropped, and null text stays null."""
    return _with_rewritten_text(docs, pseudonymise)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``token_ids`` (empty for null text), ``n_tokens`` and ``round_trip_ok``."""
    encoded_df = bpe.encode_with_round_trip_check(
        docs.select("doc_id", "text"), read_vocabulary()
    )
    return encoded_df.select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        "round_trip_ok",
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", cut_benchmark_passages),
    ("personal_data", replace_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_base: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as a new table for the next stage to read."""
    docs = read_documents(spark, sf_dir)
    outputs = Outputs.under(spark, output_base)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(outputs.table(name))
        docs = spark.read.parquet(outputs.table(name))
    return docs


def _with_rewritten_text(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Rewrite ``text`` with ``transform``. Other columns get temporary positional names to avoid collisions."""
    temp_columns = [
        "text" if name.lower() == "text" else f"column_{index}"
        for index, name in enumerate(docs.columns)
    ]
    rewritten_df = (
        transform(docs.toDF(*temp_columns)).select(temp_columns).toDF(*docs.columns)
    )
    return (
        rewritten_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else rewritten_df
    )
