"""Test connected components, PageRank and hourly occupancy against brute-force reference implementations."""

import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest

from cabledger.operators.components import connected_components
from cabledger.operators.pagerank import pagerank
from cabledger.operators.trips import measurable_trips
from cabledger.plans.demand.fleet import compute_hourly_occupancy
from cabledger.plans.traffic.grid import find_congestion_clusters
from cabledger.sources.layouts import COORD
from cabledger.sources.tables import create_small_df
from tests.compare import collect_sorted
from tests.samples import make_df, trip


def reference_connected_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for low, high in edges:
        merged = components[low] | components[high]
        components |= dict.fromkeys(merged, merged)
    return sorted((node, min(component)) for node, component in components.items())


@pytest.mark.parametrize("edge_count", [150, 900])
def test_connected_components_merge_across_blocks(spark, edge_count):
    rng = random.Random(edge_count)
    edges = [
        (low, low + rng.randint(1, 5))
        for low in rng.choices(range(-100, 200), k=edge_count)
    ]
    components_df = connected_components(
        create_small_df(spark, edges, "low bigint, high bigint"), block_span=5, fan_in=8
    )
    assert collect_sorted(components_df) == reference_connected_components(edges)


def test_congestion_cluster_spans_days_and_diagonal_cells(spark):
    start = datetime(2015, 12, 29, 22)
    diagonal_trips = [
        trip(
            start + timedelta(hours=hour),
            60,
            pickup_latitude=40.605 + offset,
            pickup_longitude=-73.905 + offset,
        )
        for hour, offset in enumerate([0.01, 0.0] * 60)
    ]
    isolated_trips = [
        trip(start, 60, pickup_latitude=40.635, pickup_longitude=-73.895)
    ] * 2
    assert collect_sorted(
        find_congestion_clusters(
            measurable_trips(
                make_df(spark, diagonal_trips + isolated_trips, COORD.schema)
            )
        )
    ) == [
        (start, 4061, -7390, start + timedelta(hours=119), 120, 120),
        (start, 4063, -7390, start, 1, 2),
    ]


def test_pagerank_matches_numpy_power_iteration(spark):
    rng = np.random.default_rng(9)
    weights = rng.integers(1, 9, (12, 12)) * (rng.random((12, 12)) < 0.5)
    dangling_nodes, unreachable_nodes = [3, 8], [5]
    weights[dangling_nodes, :] = weights[:, unreachable_nodes] = 0
    edges = [
        (int(source), int(target), int(weights[source, target]))
        for source, target in zip(*weights.nonzero())
    ]
    transition_weights = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    scores = np.full(12, 1 / 12)
    for _ in range(7):
        scores = 0.15 / 12 + 0.85 * scores @ (
            transition_weights / transition_weights.sum(axis=1, keepdims=True)
        )
    ranks_df = pagerank(
        create_small_df(spark, edges, "source bigint, target bigint, weight bigint"),
        iterations=7,
    )
    assert collect_sorted(ranks_df) == list(
        zip(
            range(12),
            map(pytest.approx, scores),
            weights.sum(axis=1),
            weights.sum(axis=0),
        )
    )


def test_hourly_occupancy_matches_per_second_count(spark):
    rng = random.Random(10)
    start = datetime(2024, 12, 31, 12)
    intervals = [
        (rng.randrange(0, 4 * 3600, 600), rng.choice([1, 600, 3600, 10_800]))
        for _ in range(40)
    ]
    intervals += [(8 * 3600 - 1, 7202), (12 * 3600 - 30, 600), (0, 181 * 60)]
    active_by_second = Counter(
        second
        for offset, duration in intervals
        for second in range(offset, offset + duration)
    )
    trips = [
        trip(start + timedelta(seconds=offset), duration / 60)
        for offset, duration in intervals
    ]
    hourly_rows = collect_sorted(compute_hourly_occupancy(make_df(spark, trips), 2024))
    counts_by_hour = [
        [active_by_second[hour * 3600 + second] for second in range(3600)]
        for hour in range(12)
    ]
    assert [row[1:] for row in hourly_rows[:-12]] == [(0, 0)] * (366 * 24 - 12)
    assert hourly_rows[-12:] == [
        (start + timedelta(hours=hour), max(counts), pytest.approx(np.mean(counts)))
        for hour, counts in enumerate(counts_by_hour)
    ]


def test_hourly_occupancy_includes_trips_started_in_previous_year(spark):
    trips = [
        trip("2023-12-31 23:50", 40),
        trip("2023-12-30 00:00", 50 * 60),
        trip("2023-12-31 23:50", 10),
    ]
    hourly_rows = collect_sorted(
        compute_hourly_occupancy(make_df(spark, trips), 2024).filter("peak_cabs > 0")
    )
    assert hourly_rows == [
        (datetime(2024, 1, 1, 0), 2, 1.5),
        (datetime(2024, 1, 1, 1), 1, 1.0),
    ]
