"""Tests for revenue reports against hand-computed results. The default trip has fare 10.00, tip 2.00, total 14.00."""

from datetime import date, datetime

import pytest

from cabledger.plans.revenue.billing import refund_matching
from cabledger.plans.revenue.rate_codes import rate_code_report
from tests.compare import approx_rows, plan_of, collect_sorted
from tests.samples import trip

JANUARY = date(2024, 1, 1)


def test_totals_are_reconciled_in_whole_cents(report):
    trips = [
        trip(total_amount=total) for total in (14.0, 14.004, 14.005, 15.0, 13.0)
    ] + [trip(vendorid=None, extra=None)]
    assert report("total_reconciliation", zone_trips=trips) == [
        (2024, None, "incomplete", 1, None),
        (2024, 1, "equal", 2, 0),
        (2024, 1, "total_higher", 2, 101),
        (2024, 1, "total_lower", 1, -100),
    ]


def test_each_charge_matches_one_refund_of_equal_amount(report):
    trips = [
        trip(vendorid=None, total_amount=total)
        for total in (14.0, -14.0, -14.0, -7.0, 0.0, 5.0)
    ]
    assert [row[5:] for row in report("refund_matching", zone_trips=trips)] == [
        (7.0, 1, 0, 1),
        (14.0, 2, 1, 1),
    ]


def test_refund_matching_returns_same_rows_with_and_without_broadcast(
    spark, sample_base, request
):
    broadcast_df = refund_matching(spark, sample_base)
    request.getfixturevalue("no_broadcast")
    no_broadcast_df = refund_matching(spark, sample_base)
    assert "LeftSemi" in plan_of(broadcast_df) and "Broadcast" not in plan_of(
        no_broadcast_df
    )
    assert collect_sorted(broadcast_df) == collect_sorted(no_broadcast_df) != []


def test_fare_outliers_exclude_iqr_boundary_values_and_low_volume_routes(report):
    totals = [6.99, 7.0, 10.0, 10.0, 11.0, 11.0, 12.0, 12.0, 12.0, 15.0, 15.01, 15.01]
    trips = [trip(total_amount=total) for total in totals] + [
        trip(dolocationid=3, total_amount=total) for total in (1.0, 1.0, 1.0, 99.0)
    ]
    assert [row[5:] for row in report("route_fare_outliers", zone_trips=trips)] == [
        (699, 1000, 1200, "low"),
        (1501, 1000, 1200, "high"),
        (1501, 1000, 1200, "high"),
    ]


def test_duplicates_must_match_on_all_columns(report):
    trips = (
        [trip()] * 3
        + [trip(store_and_fwd_flag="n")]
        + [trip(None, total_amount=None)] * 2
    )
    assert report("repeated_record_report", zone_trips=trips) == [
        (2024, 1, None, 2, 1, 2, 0),
        (2024, 1, JANUARY, 4, 2, 3, 2800),
    ]


def test_restatement_classifies_late_records_by_change_type(report):
    existing_trips = [trip(pulocationid=zone) for zone in (1, 2, 3, 4, 4)]
    totals = {1: 14.0, 2: 15.5, 3: 0.0, 4: 14.0, 5: 7.0}
    late_trips = [
        trip(pulocationid=zone, total_amount=total, received_at=datetime(2024, 2, 1))
        for zone, total in totals.items()
    ]
    assert report(
        "revenue_restatement", zone_trips=existing_trips, late_zone_trips=late_trips
    ) == [
        (JANUARY, "added", 1, 0, 700),
        (JANUARY, "corrected", 1, 1, 150),
        (JANUARY, "deduplicated", 1, 2, -1400),
        (JANUARY, "unchanged", 1, 1, 0),
        (JANUARY, "voided", 1, 1, -1400),
    ]


def test_rate_code_counts_include_null_codes_and_exclude_unpaid_trips(report):
    trips = [
        trip(),
        trip(None),
        trip(ratecodeid=None),
        trip(fare_amount=0.0),
        trip(trip_distance=None),
    ]
    assert report("rate_code_counts_sql", coord_trips=trips) == [(None, 1), (1, 2)]


def test_rate_code_report_records_execution_time_per_variant(
    spark, empty_base, outputs
):
    rate_code_report(spark, empty_base, outputs.base, run_tag="trial")
    [record] = spark.read.json(outputs.metrics("rate_code_arms", "trial")).collect()
    durations = [record[f"{variant}_seconds"] for variant in ("parquet", "csv", "join")]
    assert min(durations) > 0 and record.execution_time_seconds == pytest.approx(
        sum(durations)
    )


def test_service_zone_join_does_not_fan_out_on_duplicate_lookup_keys(report):
    lookup = [{"locationid": 1, "service_zone": name} for name in ("Core", "Airport")]
    trips = [
        trip(),
        trip(fare_amount=30.0),
        trip(dolocationid=None, fare_amount=20.0),
        trip(dolocationid=1),
    ]
    assert report(
        "rate_codes_by_service_zone", zone_trips=trips, zone_lookup=lookup
    ) == approx_rows(
        [
            (1, "Airport", "Airport", 1, 25.0, 10.0, 5 / 1.60934),
            (1, "Airport", "Unknown", 3, 75.0, 20.0, 10 / 1.60934),
        ]
    )


def test_revenue_trend_windows_use_calendar_days(report):
    trips = [
        trip(f"2024-01-0{day} 06:00", total_amount=total)
        for day, total in ((1, 7.0), (7, 14.0), (8, 14.0), (8, 7.0))
    ]
    assert report(
        "daily_revenue_trend",
        zone_trips=[*trips, trip("2023-12-31 06:00"), trip(pulocationid=None)],
    ) == [
        (1, date(2024, 1, 1), 1, 7.0, 1.0, 7.0, None),
        (1, date(2024, 1, 7), 1, 14.0, 3.0, 21.0, None),
        (1, date(2024, 1, 8), 2, 21.0, 5.0, 42.0, 3.0),
    ]


def test_tip_rates_include_zero_tips_and_exclude_negative_and_null_tips(report):
    invalid_trips = [trip(tip_amount=-1.0), trip(tip_amount=None)]
    trips = [
        trip(),
        trip(tip_amount=0.0, fare_amount=30.0),
        trip(payment_type=None),
        *invalid_trips,
    ]
    assert report("tip_rates", coord_trips=trips) == approx_rows(
        [(2015, 1, None, 1, 1.0, 2.0, 20.0), (2015, 1, 1, 2, 0.5, 1.0, 5.0)]
    )


def test_revenue_cube_distinguishes_nulls_from_subtotals_and_counts_distinct_zones(
    report,
):
    trips = [
        trip(),
        trip(minutes=30, payment_type=None),
        trip(minutes=20, pulocationid=None),
    ]
    rows = report(
        "revenue_cube",
        zone_trips=trips,
        zone_lookup=[{"locationid": 1, "borough": "North"}] * 2,
    )
    assert len(rows) == 4 * (3 + 2 + 2 + 1)
    assert [(row[0], *row[3:]) for row in rows if row[0] >= 13] == [
        (13, "North", None, 2, 28.0, 20.0, 1),
        (13, "Unknown", None, 1, 14.0, 20.0, 0),
        (14, None, None, 1, 14.0, 30.0, 1),
        (14, None, 1, 2, 28.0, 15.0, 1),
        (15, None, None, 3, 42.0, 20.0, 1),
    ]
