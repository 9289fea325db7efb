"""Test that joins return the same rows with and without broadcasting, and distribute hot keys across partitions."""

import pytest
from pyspark.sql.functions import explode, lit, sequence, spark_partition_id

from cabledger.operators import joins
from cabledger.operators.joins import (
    fits_broadcast,
    skew_safe_join,
    salted_join,
    with_join_hint,
)
from cabledger.plans.demand.places import trips_by_zone_name
from cabledger.sources.tables import create_small_df
from tests.compare import assert_same_rows, sort_rows, plan_of, collect_sorted

ROWS = [(key, i) for i, key in enumerate([7] * 300 + [None] * 200 + list(range(400)))]
LOOKUP_ROWS = [
    (7, "hot"),
    (7, "hot again"),
    (None, "null"),
    (3, "cold"),
    (999, "unused"),
]


def nested_loop_join(lookup_rows, how):
    for row in ROWS:
        labels = [label for key, label in lookup_rows if key == row[0]]
        if how in ("inner", "left"):
            yield from ((*row, label) for label in labels or [None] * (how == "left"))
        elif bool(labels) == (how == "left_semi"):
            yield row


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("side_fits", [True, False])
@pytest.mark.parametrize(
    "side",
    [LOOKUP_ROWS, [row for row in LOOKUP_ROWS if row[0] is not None]],
    ids=["null key", "no null key"],
)
def test_all_join_types_are_null_safe(spark, request, how, side_fits, side):
    if not side_fits:
        request.getfixturevalue("no_broadcast")
    skewed_df = create_small_df(spark, ROWS, "key bigint, number int").repartition(4)
    joined_df = skew_safe_join(
        skewed_df, create_small_df(spark, side, "key int, label string"), ["key"], how
    )
    assert ("BroadcastHashJoin" in plan_of(joined_df)) == side_fits
    assert collect_sorted(joined_df) == sort_rows(nested_loop_join(side, how))


def test_oversized_lookup_is_not_broadcast_when_spark_underestimates_size(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 1000)
    lookup_df = spark.range(1).select(explode(sequence("id", lit(999))).alias("key"))
    joined_df = skew_safe_join(spark.range(2000).toDF("key"), lookup_df, ["key"])
    assert collect_sorted(joined_df) == [(key,) for key in range(1000)]
    assert "Broadcast" not in plan_of(joined_df)


def test_duplicate_rows_are_balanced_across_partitions(spark, no_broadcast, configure):
    configure("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(0, 24_000, 1, 64).selectExpr(
        "if(id % 3 = 0, -1, id) AS key"
    )
    joined_df = skew_safe_join(skewed_df, spark.range(-1, 24_000).toDF("key"), ["key"])
    partition_sizes = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 24_000
    assert max(partition_sizes) < 1.2 * 24_000 / 8


def count_rows_per_partition(df):
    return [count for _, count in df.groupBy(spark_partition_id()).count().collect()]


@pytest.mark.parametrize("strategy", ["merge", "shuffle_hash"])
def test_highly_compressible_hot_key_stays_evenly_partitioned(spark, strategy):
    skewed_df = spark.range(0, 24_000, 1, 8).selectExpr("id DIV 24000 AS key")
    joined_df = salted_join(
        skewed_df, spark.range(3).toDF("key"), ["key"], strategy=strategy
    )
    assert count_rows_per_partition(joined_df) == [3000] * 8
    assert plan_of(joined_df, "simple").count("Exchange") == 2


@pytest.mark.parametrize("size", [10_000, 40_000])
def test_rows_per_task_stay_bounded_as_input_partition_grows(spark, monkeypatch, size):
    monkeypatch.setattr(joins, "_ROWS_PER_TASK", 1000)
    skewed_df = spark.range(0, size, 1, 1).selectExpr(f"id DIV {size} AS key", "id")
    joined_df = salted_join(
        skewed_df,
        spark.range(3).toDF("key"),
        ["key"],
        strategy="merge",
        spread_by=["id"],
    )
    partition_sizes = count_rows_per_partition(joined_df)
    assert sum(partition_sizes) == size and max(partition_sizes) < 1200


def test_partition_count_scales_with_lookup_size(spark, no_broadcast, monkeypatch):
    monkeypatch.setattr(joins, "_SIDE_BYTES_PER_TASK", 16_000)
    joined_df = skew_safe_join(
        spark.range(1000).toDF("key"), spark.range(20_000).toDF("key"), ["key"]
    )
    assert len(count_rows_per_partition(joined_df)) == 20


def test_salted_join_supports_empty_input_and_chaining(spark, no_broadcast):
    keys_df = spark.range(3).toDF("key")
    for empty_df in (
        keys_df.filter("false"),
        keys_df.distinct().filter("key > 5"),
        create_small_df(spark, [], "key bigint"),
    ):
        assert (
            skew_safe_join(
                skew_safe_join(empty_df, keys_df, ["key"]), keys_df, ["key"]
            ).collect()
            == []
        )


@pytest.mark.parametrize("unit", ["x" * 8, [0.5]], ids=["text", "list"])
def test_string_and_array_sizes_count_towards_broadcast_limit(spark, monkeypatch, unit):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 1000)
    lookup_dfs = [
        spark.range(10).withColumn("name", lit(unit * length)) for length in (2, 12)
    ]
    assert list(map(fits_broadcast, lookup_dfs)) == [True, False]


@pytest.mark.parametrize(
    ("strategy", "operator"),
    [
        ("broadcast", "BroadcastHashJoin"),
        ("merge", "SortMergeJoin"),
        ("shuffle_hash", "ShuffledHashJoin"),
    ],
)
def test_join_strategy_changes_plan_but_not_result_or_session_conf(
    spark, rough_base, strategy, operator
):
    original_conf = spark.conf.getAll
    counts_df = trips_by_zone_name(spark, rough_base, strategy)
    assert operator in plan_of(counts_df)
    assert_same_rows(counts_df, trips_by_zone_name(spark, rough_base))
    assert spark.conf.getAll == original_conf


def test_oversized_broadcast_raises(spark, rough_base, no_broadcast):
    with pytest.raises(ValueError, match="too large to broadcast"):
        trips_by_zone_name(spark, rough_base, "broadcast")


def test_unknown_join_strategy_raises(spark):
    with pytest.raises(ValueError, match="unknown join strategy"):
        with_join_hint(spark.range(1), "nested_loop")
