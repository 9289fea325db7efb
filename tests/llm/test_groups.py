"""Test salted joins, global row numbering and deduplication for correctness and skew handling."""

from pyspark.sql.functions import desc, spark_partition_id

from cabledger.llm.groups import (
    deduplicate_wide_rows,
    group_sizes,
    salted_group_join,
    with_global_row_number,
)
from tests.compare import collect_sorted


def test_salted_join_matches_plain_join_and_spreads_hot_key(
    spark, no_broadcast, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(6000).selectExpr(
        "id AS doc_id", "if(id < 5000, 0, nullif(id, 5999)) AS key"
    )
    groups_df = spark.range(0, 6000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = salted_group_join(
        skewed_df, groups_df, "key", group_sizes(skewed_df, "key"), "left"
    )
    assert collect_sorted(joined_df) == collect_sorted(
        skewed_df.join(groups_df, "key", "left")
    )
    assert (
        max(
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 2000
    )


def test_global_row_numbers_span_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert collect_sorted(
        with_global_row_number(spark.range(1000), [desc("id")], "place")
    ) == [(id_, 999 - id_) for id_ in range(1000)]


def test_removes_duplicates_and_returns_unique_input_unchanged(spark, no_broadcast):
    df = spark.range(3000).selectExpr(
        "if(id < 1000, 0, nullif(id DIV 2, 700)) AS key", "id % 3 AS value"
    )
    assert collect_sorted(deduplicate_wide_rows(df, "key")) == collect_sorted(
        df.distinct()
    )
    unique_df = spark.range(10)
    assert deduplicate_wide_rows(unique_df, "id") is unique_df
