"""Tests for quantiles, rankings, sigma clipping and sketches against exact reference implementations."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from cabledger.crosscheck import expand_sql
from cabledger.operators.clipping import sigma_clip
from cabledger.operators.quantiles import MEDIAN, P10, P90, exact_quantiles
from cabledger.operators.ranking import top_rows_per_score
from cabledger.plans.demand.places import distinct_routes_estimate
from cabledger.plans.traffic.speed import speed_report, speed_report_sql
from cabledger.sources.tables import create_small_df
from tests.compare import assert_same_rows, query_duckdb, sort_rows, collect_sorted


def make_grouped_values_df(spark, groups):
    rows = ((key, float(value)) for key, values in groups.items() for value in values)
    return create_small_df(spark, rows, "key string, value double").repartition(3)


@pytest.mark.parametrize("sort_limit", [1_000_000, 20])
def test_exact_quantiles_match_nearest_rank_values(spark, sort_limit):
    rng = np.random.default_rng(6)
    groups = {
        "wide": rng.normal(0, 1000, 1001),
        "crowded": 5 + rng.random(2000) * 1e-9,
        "tied": [3.0] * 900 + list(rng.normal(3, 0.001, 100)),
        "single": [-2.5],
        None: range(10),
    }
    quantiles = {"p10": P10, "median": MEDIAN, "p90": P90}
    actual_df = exact_quantiles(
        make_grouped_values_df(spark, groups),
        ["key"],
        "value",
        quantiles,
        sort_limit=sort_limit,
    )
    assert collect_sorted(actual_df) == sort_rows(
        (
            key,
            len(values),
            *(
                sorted(values)[math.ceil(quantile * len(values)) - 1]
                for quantile in quantiles.values()
            ),
        )
        for key, values in groups.items()
    )


@pytest.mark.parametrize("size", [0, 3, 2000])
def test_top_rows_per_score_matches_sorting_by_each_score(spark, size):
    rng = np.random.default_rng(size)
    rows = [
        (
            row_id,
            int(rng.integers(20)),
            None if row_id % 2 else int(rng.integers(10**6)),
        )
        for row_id in range(size)
    ]
    scores = {"tied": col("a"), "sparse": -col("b")}
    actual_df = top_rows_per_score(
        create_small_df(spark, rows, "n int, a int, b int"),
        "list",
        scores,
        [col("n")],
        5,
    )
    expected = {
        "sparse": sorted(
            (row for row in rows if row[2] is not None), key=lambda row: row[2]
        ),
        "tied": sorted(rows, key=lambda row: -row[1]),
    }
    assert collect_sorted(actual_df) == [
        (name, rank, *row)
        for name, ranked in expected.items()
        for rank, row in enumerate(ranked[:5], 1)
    ]


def test_sigma_clip_matches_numpy_reference(spark):
    rng = np.random.default_rng(8)
    groups = {
        "heavy tails": rng.standard_cauchy(3000),
        "one more in every pass": [
            *rng.normal(0, 1, 100),
            *(100.0**power for power in range(1, 9)),
        ],
        "equal": [0.1] * 30,
        "on the limit": [0] * 9 + [10],
        None: [1, 2],
    }
    expected = []
    for key, values in groups.items():
        inliers = np.array(values, dtype=float)
        for _ in range(5):
            inliers = inliers[np.abs(inliers - inliers.mean()) <= 3 * inliers.std()]
        expected.append(
            (
                key,
                len(values),
                len(inliers),
                *map(pytest.approx, (np.mean(values), inliers.mean(), inliers.max())),
            )
        )
    assert collect_sorted(
        sigma_clip(make_grouped_values_df(spark, groups), ["key"], "value")
    ) == sort_rows(expected)


def test_sigma_clip_keeps_groups_despite_floating_point_error(spark):
    groups = {
        "nearly equal": [0.1, np.nextafter(0.1, 1)] * 5000,
        "overflowing": [1e300, -1e300, 1.0, 2.0],
    }
    clipped_df = sigma_clip(make_grouped_values_df(spark, groups), ["key"], "value")
    assert collect_sorted(clipped_df, "key", "kept_rows") == [
        (key, len(values)) for key, values in groups.items()
    ]


def test_distinct_route_estimates_are_close_to_exact_counts(spark, any_base):
    exact_counts_sql = """
        SELECT
            grain, date_trunc(grain, pickup_date)::DATE AS start,
            count(*) AS trips, count(DISTINCT (pulocationid, dolocationid)) AS routes
        FROM (SELECT *, unnest(['day', 'month', 'year']) AS grain FROM $routed_trips)
        GROUP BY ALL
    """
    assert collect_sorted(distinct_routes_estimate(spark, any_base)) == sort_rows(
        (
            row["grain"],
            row["start"],
            row["trips"],
            pytest.approx(row["routes"], rel=0.05, abs=2),
        )
        for row in query_duckdb(expand_sql(exact_counts_sql), any_base).to_pylist()
    )


def test_sql_speed_report_differs_only_in_approximate_percentiles(spark, any_base):
    approx_quantiles = {"median_duration_minutes": MEDIAN, "p90_duration_minutes": P90}
    report_df = speed_report_sql(spark, any_base)
    assert_same_rows(
        report_df.drop(*approx_quantiles),
        speed_report(spark, any_base).drop(*approx_quantiles),
    )
    durations_by_hour = defaultdict(list)
    for hour, minutes in collect_sorted(
        spark.table("measurable_trips"), "pickup_hour", "duration_minutes"
    ):
        durations_by_hour[hour].append(minutes)
    for row in report_df.collect():
        for column, quantile in approx_quantiles.items():
            rank = math.ceil(quantile * row.trips)
            assert (
                row[column]
                in durations_by_hour[row.pickup_hour][max(rank - 2, 0) : rank + 1]
            )
