"""Upserts of late-arriving batches are order-independent, idempotent and safe to retry after an interruption."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cabledger import cli
from cabledger.crosscheck import load_crosscheck_sql
from cabledger.operators.upsert import with_null_received_at
from cabledger.plans.loading import corrections
from cabledger.plans.loading.corrections import (
    upsert_late_trips,
    open_hourly_load_table,
    refresh_hourly_load,
    build_hourly_load_rows,
    open_trip_table,
)
from cabledger.sources.layouts import LATE_TRIP_SCHEMA, ZONE
from cabledger.sources.tables import read_late_trips, read_trips
from tests.compare import assert_same_rows, query_duckdb, collect_sorted
from tests.samples import make_df, trip, write_input_base

JANUARY = trip("2024-01-12 06:00")
MARCH = trip("2024-03-05 09:00")


def make_late_trips_df(spark, *trips):
    return make_df(
        spark,
        (row | {"received_at": datetime(2025, 1, 1)} for row in trips),
        LATE_TRIP_SCHEMA,
    )


def list_revision_folders(table):
    return sorted(
        str(folder.relative_to(table.path))
        for folder in Path(table.path).glob("part=*/revision=*")
    )


@pytest.fixture
def table(spark, outputs):
    trip_table = open_trip_table(spark, outputs.revisable("trips"))
    trip_table.create(with_null_received_at(make_df(spark, [JANUARY, JANUARY, MARCH])))
    return trip_table


def test_out_of_order_and_replayed_batches_match_single_upsert(
    spark, rough_base, outputs
):
    table = open_trip_table(spark, outputs.revisable("trips"))
    table.create(with_null_received_at(read_trips(spark, rough_base, ZONE)))
    for day in (3, 1, 2, 1):
        upsert_late_trips(
            table,
            read_late_trips(spark, rough_base).filter(F.day("received_at") == day),
        )
    assert_same_rows(
        table.read(), query_duckdb(load_crosscheck_sql("late_trip_upsert"), rough_base)
    )


def test_upsert_reads_and_rewrites_only_affected_partition(spark, table):
    # Corrupt the other day's partition so that any read of it fails.
    for file in Path(table.path).glob("part=65/*/*.parquet"):
        file.write_bytes(b"not Parquet")
    upsert_late_trips(
        table, make_late_trips_df(spark, JANUARY | {"total_amount": 20.0})
    )
    assert collect_sorted(table.read([12]), "total_amount") == [(20.0,)]
    assert list_revision_folders(table) == ["part=12/revision=1", "part=65/revision=0"]


def test_revision_from_earlier_run_is_listed_as_superseded_but_not_deleted(
    spark, table, capsys
):
    upsert_late_trips(
        open_trip_table(spark, table.path), make_late_trips_df(spark, JANUARY)
    )
    assert list_revision_folders(table) == [
        "part=12/revision=0",
        "part=12/revision=1",
        "part=65/revision=0",
    ]
    assert table.superseded() == [f"{table.path}/part=12/revision=0"]
    cli.main(["superseded", table.path])
    assert "part=12/revision=0" in capsys.readouterr().out


def test_interrupted_upsert_is_invisible_to_readers_and_can_be_retried(
    spark, table, stopped_before_completion
):
    late_trips_df = make_late_trips_df(
        spark, JANUARY | {"total_amount": 20.0}, trip(None, total_amount=5.0)
    )
    with stopped_before_completion:
        upsert_late_trips(table, late_trips_df)
    assert collect_sorted(table.read(), "total_amount") == [(14.0,)] * 3
    upsert_late_trips(table, late_trips_df)
    assert collect_sorted(table.read(), "total_amount") == [(5.0,), (14.0,), (20.0,)]


def test_nightly_runs_apply_corrections_incrementally(spark, tmp_path, outputs):
    for day, original_trip in enumerate([JANUARY, MARCH], 1):
        late_trips = [
            original_trip
            | {"total_amount": 20.0, "received_at": datetime(2025, 1, day)}
        ]
        base = write_input_base(
            tmp_path / str(day), zone_trips=[JANUARY, MARCH], late_zone_trips=late_trips
        )
        merged_df = corrections.late_trip_upsert(spark, base, outputs.base)
    assert collect_sorted(merged_df, "total_amount") == [(20.0,), (20.0,)]


def test_empty_revision_clears_partition(table):
    table.revise(table.read().filter("false"), parts=[12])
    assert table.parts_of(table.read()) == {65}


def test_recreating_table_discards_earlier_revisions(spark, table):
    upsert_late_trips(table, make_late_trips_df(spark, MARCH))
    table.create(with_null_received_at(make_df(spark, [JANUARY])))
    assert collect_sorted(table.read(), "received_at") == [(None,)]


def test_refresh_adds_and_removes_hours_and_is_idempotent(spark, table, outputs):
    hourly_load_table = open_hourly_load_table(spark, outputs.revisable("load"))
    hourly_load_table.create(build_hourly_load_rows(table.read()))
    late_trips_df = make_late_trips_df(
        spark, MARCH | {"total_amount": 0.0}, trip("2024-03-06 10:00")
    )
    expected = [
        (date(2024, 1, 12), 6, 2, 1, 28.0, False),
        (date(2024, 3, 6), 10, 1, 1, 14.0, True),
    ]
    for _ in range(2):
        refresh_hourly_load(hourly_load_table, table, late_trips_df)
        assert collect_sorted(hourly_load_table.read()) == expected


def test_two_nightly_batches_for_same_hour_match_full_rebuild(spark, tmp_path, outputs):
    trips = [JANUARY, JANUARY | {"pulocationid": 7}]
    for day, original_trip in enumerate(trips, 1):
        late_trips = [
            original_trip
            | {"total_amount": 20.0, "received_at": datetime(2025, 1, day)}
        ]
        base = write_input_base(
            tmp_path / str(day), zone_trips=trips, late_zone_trips=late_trips
        )
        hourly_load_df = corrections.hourly_load_merge(spark, base, outputs.base)
    assert collect_sorted(hourly_load_df) == [(date(2024, 1, 12), 6, 2, 2, 40.0, True)]
