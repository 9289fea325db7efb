"""Queries that run each operator on the full tables under an input base path, with digests in place of long outputs."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, octet_length, sha2, size

from cabledger.llm import bpe
from cabledger.llm.batches import text_or_empty
from cabledger.llm.decontamination import find_contamination
from cabledger.llm.near_duplicates import find_near_duplicate_clusters
from cabledger.llm.pseudonyms import pseudonymise
from cabledger.llm.quality_classifier import fit_quality_model, score_quality
from cabledger.llm.quality_rules import evaluate_quality
from cabledger.llm.repeated_lines import remove_repeated_units
from cabledger.llm.repeated_spans import remove_repeated_spans
from cabledger.llm.sharding import assign_shards, document_size, write_shards
from cabledger.llm.text_statistics import with_text_counts
from cabledger.sources.tables import read_raw_table
from cabledger.sources.workspace import Outputs, checkpointed

TOKENIZER_FILE = "byte_bpe_50k.json"


def read_documents(spark: SparkSession, input_base: str) -> DataFrame:
    return read_raw_table(spark, input_base, "documents")


def read_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the byte-level BPE vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def token_round_trip(
    spark: SparkSession, input_base: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = read_vocabulary(tokenizer_dir)
    return bpe.decode(
        bpe.encode(_texts(spark, input_base), vocabulary).drop("text"), vocabulary
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _list_digest("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_span_removal(spark: SparkSession, input_base: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return each document's removal counts and a digest of the remaining text."""
    return remove_repeated_spans(_texts(spark, input_base)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_line_removal(spark: SparkSession, input_base: str) -> DataFrame:
    """Deduplicate lines and long partial lines, and return each document's cleaned text and removed spans."""
    return remove_repeated_units(_texts(spark, input_base), passage_words=20)


def benchmark_contamination(spark: SparkSession, input_base: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarise the matched items."""
    return find_contamination(
        _texts(spark, input_base), read_raw_table(spark, input_base, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _list_digest("item_ids").alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, input_base: str) -> DataFrame:
    """Return each document's text counts and whether it passes the fixed thresholds and per-source outlier check."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluate_quality(read_documents(spark, input_base)).select(
        "doc_id", *count_cols, "base_failed", "kept", "distance"
    )


def near_duplicate_components(spark: SparkSession, input_base: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles and a similarity threshold of 0.75."""
    return find_near_duplicate_clusters(_texts(spark, input_base))


def balanced_shards(
    spark: SparkSession,
    input_base: str,
    output_base: str | None = None,
    n_shards: int = 24,
) -> DataFrame:
    """Write documents to size-balanced shards, co-locating duplicates, and return the shard assignments."""
    assigned = assign_shards(read_documents(spark, input_base), n_shards=n_shards)
    return write_shards(
        assigned, Outputs.under(spark, output_base).table("document_shards")
    ).select(
        "doc_id",
        document_size().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def pseudonymised_documents(spark: SparkSession, input_base: str) -> DataFrame:
    """Return each document's pseudonymised text and the replaced spans."""
    return pseudonymise(_texts(spark, input_base)).withColumn(
        "n_replaced", size("replaced").cast("long")
    )


def quality_scores(
    spark: SparkSession, input_base: str, folds: int = 5, threshold: float = 0.3
) -> DataFrame:
    """Predict each document's probability of good quality, holding one of ``folds`` folds out of training."""
    is_held_out = crc32(col("doc_id").cast("string")) % folds == 0
    docs_with_counts = checkpointed(
        with_text_counts(_texts(spark, input_base)).drop("text")
    )
    model = fit_quality_model(
        docs_with_counts,
        read_raw_table(spark, input_base, "labels").filter(~is_held_out),
    )
    predicted = (col("score") >= threshold).cast("int")
    scored = score_quality(docs_with_counts, model)
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _texts(spark: SparkSession, input_base: str) -> DataFrame:
    return read_documents(spark, input_base).select("doc_id", "text")


def _list_digest(column: str) -> Column:
    return sha2(array_join(col(column).cast("array<string>"), ","), 256)
