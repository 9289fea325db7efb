"""Tests for traffic reports against hand-computed results.

The default trip runs from grid cell (4075, -7399) to (4077, -7398).
"""

import random
import re
from datetime import datetime, timedelta

import pytest

from cabledger.crosscheck import load_crosscheck_sql
from cabledger.plans.traffic import pooling
from cabledger.plans.traffic.pooling import shared_ride_potential
from cabledger.sources.layouts import COORDINATES
from tests.compare import assert_same_rows, query_duckdb, plan_of
from tests.samples import trip, write_input_base


def test_slow_trip_counts_as_congested_only_if_at_least_one_km(report):
    trips = [
        trip(),
        trip(minutes=40),
        trip(minutes=10, trip_distance=0.5),
        trip(pickup_latitude=0.0),
    ]
    # The dropoff is 2.224 km north and 0.842 km east of the pickup.
    total_km, straight_km = 4.5 * 1.60934, 2.378
    [row] = report("congestion_grid", coord_trips=trips)
    assert row[:5] == (4075, -7399, "Morning", 3, 1)
    assert row[5:] == pytest.approx(
        (1 / 3, total_km, total_km / 3 / straight_km), rel=1e-3
    )


def test_top_grid_routes_break_ties_by_cell(report):
    trips = [
        trip(dropoff_latitude=latitude) for latitude in (40.805, 40.795, 40.785, 40.775)
    ]
    assert report(
        "top_grid_routes",
        coord_trips=[*trips, trip(minutes=20, dropoff_latitude=40.805)],
    ) == [
        ("Morning", 1, 4075, -7399, 4080, -7398, 2, 15.0),
        ("Morning", 2, 4075, -7399, 4077, -7398, 1, 10.0),
        ("Morning", 3, 4075, -7399, 4078, -7398, 1, 10.0),
    ]


def test_frequent_route_requires_at_least_one_in_500_trips(report):
    trips = (
        [trip()] * 997
        + [trip(dropoff_latitude=40.785)] * 2
        + [trip(dropoff_latitude=40.795)]
    )
    assert report("frequent_grid_routes", coord_trips=trips) == [
        (4075, -7399, 4077, -7398, 997),
        (4075, -7399, 4078, -7398, 2),
    ]


def test_route_duration_quantiles_are_not_interpolated(report):
    trips = [trip(minutes=minutes) for minutes in range(11)] + [
        trip("2024-01-12 23:00"),
        trip(dolocationid=None),
    ]
    assert report("route_duration_quantiles", zone_trips=trips) == [
        (1, 2, "Late", 1, 10.0, 10.0),
        (1, 2, "Morning", 10, 5.0, 9.0),
    ]


def test_pooling_matches_across_cells_and_dates_and_ignores_duplicates(report):
    # 0.004 degrees of latitude is 0.445 km; 0.01 degrees is 1.112 km.
    boundary_trips = [
        trip("2015-01-01 23:55:00"),
        trip("2015-01-02 00:05:00.9", pickup_latitude=40.759),
        trip("2015-01-02 00:15:01"),
    ]
    unmatched_trips = [trip("2015-01-03 09:00")] * 2 + [
        trip("2015-01-03 09:00", dropoff_latitude=40.785)
    ]
    assert report(
        "shared_ride_potential", coord_trips=boundary_trips + unmatched_trips
    ) == [
        (4075, -7399, 0, 2, 1, 0.5),
        (4075, -7399, 9, 2, 0, 0.0),
        (4075, -7399, 23, 1, 1, 1.0),
    ]


def test_pooling_equals_brute_force_across_trip_densities(
    spark, tmp_path, no_broadcast
):
    rng, default_trip = random.Random(5), trip()
    trips = [
        trip(
            datetime(2015, 6, 1) + timedelta(seconds=rng.gauss(0, 1500)),
            **{name: rng.gauss(default_trip[name], 0.008) for name in COORDINATES},
        )
        for _ in range(3000)
    ]
    input_base = write_input_base(tmp_path, coord_trips=trips)
    assert_same_rows(
        shared_ride_potential(spark, input_base),
        query_duckdb(load_crosscheck_sql("shared_ride_potential"), input_base),
    )


@pytest.mark.parametrize("rides_per_task", [1, 400])
def test_pooling_matches_across_skewed_and_normal_periods(
    spark, tmp_path, monkeypatch, no_broadcast, rides_per_task
):
    monkeypatch.setattr(pooling, "_RIDES_PER_TASK", rides_per_task)
    rng, default_trip = random.Random(6), trip()
    trips = [
        trip(
            datetime(1970, 1, 1) + timedelta(seconds=rng.gauss(0, 3000)),
            **{name: rng.gauss(default_trip[name], 0.008) for name in COORDINATES},
        )
        for _ in range(1500)
    ]
    input_base = write_input_base(tmp_path, coord_trips=trips)
    assert_same_rows(
        shared_ride_potential(spark, input_base),
        query_duckdb(load_crosscheck_sql("shared_ride_potential"), input_base),
    )


@pytest.mark.parametrize("rides_per_task", [1, 100])
def test_pooling_does_not_match_nulls_or_duplicates(
    report, monkeypatch, rides_per_task
):
    monkeypatch.setattr(pooling, "_RIDES_PER_TASK", rides_per_task)
    unmatched_trips = [
        trip(),
        trip(),
        trip(total_amount=-14.0),
        trip(None),
        trip(minutes=11, dropoff_latitude=None),
    ]
    matched_trips = [trip("2024-01-12 09:00"), trip("2024-01-12 09:00", minutes=11)]
    assert report(
        "shared_ride_potential", coord_trips=unmatched_trips + matched_trips * 2
    ) == [(4075, -7399, 6, 1, 0, 0.0), (4075, -7399, 9, 2, 2, 1.0)]


def test_pooling_search_shuffles_rides_once_before_replicating_to_blocks(
    spark, rough_base, no_broadcast
):
    report_df = shared_ride_potential(spark, rough_base)
    report_df.collect()
    plan = plan_of(report_df)
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert exchange_inputs and not [
        columns for columns in exchange_inputs if "block" in columns
    ]
    assert "ReusedExchange" in plan


def test_hotspot_on_period_boundary_is_excluded_from_both_period_tasks(
    report, monkeypatch
):
    find_unmatched = pooling._without_partner
    captured_dfs = []
    monkeypatch.setattr(
        pooling,
        "_without_partner",
        lambda df, *args: captured_dfs.append(df) or find_unmatched(df, *args),
    )
    monkeypatch.setattr(pooling, "_RIDES_PER_TASK", 20)
    # The Unix epoch falls on the boundary between two periods.
    hotspot_trips = [
        trip("1970-01-01 00:00", minutes=minutes) for minutes in range(1, 31)
    ]
    trips = [*hotspot_trips, trip("1969-12-31 23:55"), trip()]
    assert report("shared_ride_potential", coord_trips=trips) == [
        (4075, -7399, 0, 30, 30, 1.0),
        (4075, -7399, 6, 1, 0, 0.0),
        (4075, -7399, 23, 1, 1, 1.0),
    ]
    assert {ride.pickup_hour for ride in captured_dfs[0].collect()} == {6}
