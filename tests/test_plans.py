"""Tests for the physical plan properties that performance on large tables depends on."""

import re

import pytest

from cabledger.catalog import JOBS
from cabledger.operators.trips import filter_by_pickup_time, with_window_keys
from cabledger.plans.loading.screening import validate_lines
from cabledger.plans.quality import overview
from cabledger.plans.traffic import speed
from cabledger.sources.csv_files import open_csv
from cabledger.sources.csv_trips import read_trips_csv
from cabledger.sources.layouts import COORD, DROPOFF, PICKUP, ZONE
from tests.compare import plan_of

# The JVM does not JIT-compile methods above this bytecode size, so they run about ten times slower.
HUGE_METHOD_LIMIT = 8000


@pytest.fixture
def plan(spark, rough_base, monkeypatch):
    """Return a function that gets a job's physical plan by name; for the speed report, the plan before the write."""
    monkeypatch.setattr(speed, "deliver", lambda spark, reports, *_: reports)
    return lambda name: plan_of(JOBS[name](spark, rough_base))


def operators(plan_text):
    return re.findall(r"^\(\d+\) (\w+(?: parquet)?)", plan_text, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("window_time_band_summary", f"GreaterThanOrEqual({PICKUP},2024-01-01T00:00)"),
        ("time_band_summary", "GreaterThan(total_amount,0.0)"),
        ("speed_report", "LessThanOrEqual(dropoff_latitude,40.95)"),
        ("custom_distance_hourly_trips", "GreaterThan(trip_distance,0.0)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan, name, pushed):
    assert pushed in re.search(r"PushedFilters: .*", plan(name)).group()


def test_unused_columns_are_pruned(plan):
    read_schema = re.search(
        r"ReadSchema: struct<(.*)>", plan("time_band_summary")
    ).group(1)
    assert re.findall(r"(\w+):", read_schema) == [
        "vendorid",
        PICKUP,
        DROPOFF,
        "trip_distance",
        "total_amount",
    ]


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("calendar_enriched_trips", 0),
        ("trip_geometry", 0),
        ("slowest_trips", 0),
        ("congestion_grid", 1),
        ("monthly_null_profile", 1),
        ("refund_matching", 1),
        ("speed_report", 2),
        ("daily_revenue_trend", 2),
        ("distinct_routes_estimate", 2),
    ],
)
def test_report_has_one_scan_expected_shuffles_and_no_python_udfs(plan, name, shuffles):
    plan_operators = operators(plan(name))
    assert (plan_operators.count("Scan parquet"), plan_operators.count("Exchange")) == (
        1,
        shuffles,
    )
    assert not [operator for operator in plan_operators if "Python" in operator]


def test_route_report_scans_once_per_year_for_tips_and_once_for_routes(plan):
    assert operators(plan("route_tip_correlation_report")).count("Scan parquet") == 3


def test_eda_report_scans_twice_per_year_and_once_for_pickup_zones(
    spark, rough_base, monkeypatch
):
    captured_dfs = []

    def spy_on(action):
        return lambda df, *args: captured_dfs.append(df) or action(df, *args)

    monkeypatch.setattr(overview, "checkpointed", spy_on(overview.checkpointed))
    monkeypatch.setattr(overview, "write_json", spy_on(overview.write_json))
    overview.eda_metrics_report(spark, rough_base)
    assert (
        len(
            re.findall(
                r"Location: .*_trips\.parquet", "".join(map(plan_of, captured_dfs))
            )
        )
        == 5
    )


def test_distance_udf_is_vectorized_and_evaluated_once(plan):
    assert [
        name
        for name in operators(plan("custom_distance_hourly_trips"))
        if "Python" in name
    ] == ["ArrowEvalPython"]


def test_rankings_apply_limit_per_partition_before_merging(plan):
    assert "TakeOrderedAndProject" in operators(plan("fastest_trips"))
    for name in ("top_grid_routes", "anomaly_listing"):
        assert re.search(r"row_number\(\), \d+, Partial", plan(name))


def test_largest_codegen_methods_stay_within_jit_limit(spark, rough_base, configure):
    configure("spark.sql.adaptive.enabled", "false")
    parsed_df = read_trips_csv(open_csv(spark, rough_base, COORD.name), COORD).trips
    widest_dfs = [
        with_window_keys(
            filter_by_pickup_time(parsed_df, COORD.year, hours=[5, 6], days=[1, 2]),
            ZONE,
        ),
        validate_lines(open_csv(spark, rough_base, ZONE.name), ZONE),
        *(
            JOBS[name](spark, rough_base)
            for name in (
                "numeric_summary",
                "total_reconciliation",
                "trip_anomaly_scores",
            )
        ),
    ]
    for df in widest_dfs:
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen"))
        assert max(map(int, method_sizes)) <= HUGE_METHOD_LIMIT
