"""Tests that streaming results match batch results regardless of arrival order, micro-batch size and restarts."""

import itertools
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cabledger.crosscheck import load_crosscheck_sql
from cabledger.operators.trips import filter_by_pickup_time, with_window_keys
from cabledger.sources.csv_trips import read_trips_csv
from cabledger.sources.layouts import COORD, LOOKUP_SCHEMA, ZONE
from cabledger.sources.revisable import RevisableTable
from cabledger.streaming import intake, summaries
from cabledger.streaming.runner import BatchTable, Pace, stream_trips
from tests.compare import assert_same_rows, query_duckdb, collect_sorted
from tests.samples import (
    make_csv_archive,
    make_arrow_table,
    make_df,
    generate_malformed_files,
    generate_edge_case_tables,
    trip,
    write_csv_files,
)

ONE_FILE_PER_BATCH = Pace(max_batch_bytes=1)


@pytest.fixture
def second_batch_fails(monkeypatch):
    """Inject a worst-case failure: after the second micro-batch is written but before it is committed."""
    write_counter = itertools.count(1)

    def inject_failure(write):
        def write_then_fail(*args):
            write(*args)
            if next(write_counter) == 2:
                raise InterruptedError("stopped for the test")

        return write_then_fail

    monkeypatch.setattr(BatchTable, "put", inject_failure(BatchTable.put))
    monkeypatch.setattr(RevisableTable, "create", inject_failure(RevisableTable.create))


def write_trip_file(input_base, layout, file_name, trips):
    table_dir = input_base / f"{layout.table}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(trips, layout.schema), table_dir / f"{file_name}.parquet"
    )


@pytest.mark.parametrize(
    ("job", "layout"),
    [
        (intake.stream_distinct_trips, ZONE),
        (summaries.stream_hourly_load, ZONE),
        (summaries.stream_zone_leaderboard, ZONE),
        (summaries.stream_congestion_windows, COORD),
    ],
)
def test_restarted_stream_matches_batch_result(
    spark, tmp_path, outputs, rough_base, second_batch_fails, job, layout
):
    tables = generate_edge_case_tables()
    trips = random.Random(11).sample(tables[layout.table], len(tables[layout.table]))
    pq.write_table(
        make_arrow_table(tables["zone_lookup"], LOOKUP_SCHEMA),
        tmp_path / "zone_lookup.parquet",
    )
    write_trip_file(tmp_path, layout, "a", trips[:200])
    write_trip_file(tmp_path, layout, "b", trips[200:600])
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        job(spark, str(tmp_path), outputs.base, ONE_FILE_PER_BATCH)
    write_trip_file(tmp_path, layout, "c", trips[600:])
    assert_same_rows(
        job(spark, str(tmp_path), outputs.base),
        query_duckdb(load_crosscheck_sql(job.__name__), rough_base),
    )


def test_csv_ingest_appends_each_file_exactly_once(
    spark, tmp_path, outputs, second_batch_fails
):
    files = {
        name: lines
        for name, lines in generate_malformed_files(random.Random(12), ZONE).items()
        if None not in lines
    }
    initial_files = {name: files[name] for name in ("other_layout.csv", "b.csv")}
    write_csv_files(tmp_path / "zone_csv", initial_files)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        intake.stream_csv_ingest(spark, str(tmp_path), outputs.base, ONE_FILE_PER_BATCH)
    write_csv_files(
        tmp_path / "zone_csv",
        {name: lines for name, lines in files.items() if name not in initial_files},
    )
    expected_df = with_window_keys(
        filter_by_pickup_time(
            read_trips_csv(make_csv_archive(spark, files), ZONE).trips, ZONE.year
        ),
        ZONE,
    )
    assert_same_rows(
        intake.stream_csv_ingest(spark, str(tmp_path), outputs.base), expected_df
    )
    skipped_files = collect_sorted(
        spark.read.json(outputs.quarantine("live_zone_trips_skipped_files")),
        "file_name",
    )
    assert [path.rpartition("/")[2] for (path,) in skipped_files] == [
        "late_header.csv",
        "other_layout.csv",
    ]


def test_late_duplicates_are_dropped_by_reading_only_affected_partitions(
    spark, tmp_path, outputs
):
    january = trip("2024-01-01 06:00", vendorid=None)
    undated = trip(None)
    december = trip("2024-12-01 06:00")
    write_trip_file(tmp_path, ZONE, "a", [january, undated, trip("2024-01-02 06:00")])
    intake.stream_distinct_trips(spark, str(tmp_path), outputs.base)
    [other_partition_file] = Path(outputs.table("live_distinct_trips")).glob(
        "day=2/*/*.parquet"
    )
    original_bytes = other_partition_file.read_bytes()
    # Corrupt this file for one micro-batch so that any read of its partition fails.
    other_partition_file.write_bytes(b"not Parquet")
    write_trip_file(tmp_path, ZONE, "b", [december, january, undated, december])
    intake.stream_distinct_trips(spark, str(tmp_path), outputs.base)
    other_partition_file.write_bytes(original_bytes)
    distinct_df = intake.stream_distinct_trips(spark, str(tmp_path), outputs.base)
    assert_same_rows(
        distinct_df,
        make_df(spark, [january, undated, trip("2024-01-02 06:00"), december]),
    )


def test_interrupted_summary_write_keeps_previous_version(
    spark, tmp_path, outputs, stopped_before_completion
):
    write_trip_file(tmp_path, ZONE, "a", [trip()])
    schema = summaries.stream_hourly_load(spark, str(tmp_path), outputs.base).schema
    write_trip_file(tmp_path, ZONE, "b", [trip()])
    with stopped_before_completion:
        summaries.stream_hourly_load(spark, str(tmp_path), outputs.base)
    assert collect_sorted(
        RevisableTable(spark, outputs.revisable("live_hourly_load"), schema).read(),
        "trips",
    ) == [(1,)]
    assert collect_sorted(
        summaries.stream_hourly_load(spark, str(tmp_path), outputs.base), "trips"
    ) == [(2,)]


def test_running_leaderboard_drops_zone_no_longer_in_top_k(spark, tmp_path, outputs):
    lookup_df = make_df(
        spark,
        [{"locationid": 1, "zone": "Elm"}, {"locationid": 2, "zone": "Oak"}],
        LOOKUP_SCHEMA,
    )
    trigger = Pace(interval="100 milliseconds")
    write_trip_file(tmp_path, ZONE, "a", [trip(pulocationid=1)])
    write_trip_file(tmp_path, ZONE, "_arriving", [trip(pulocationid=2)] * 2)
    leaderboard = summaries.start_zone_leaderboard(
        stream_trips(spark, str(tmp_path), ZONE, trigger),
        lookup_df,
        outputs,
        trigger,
        k=1,
    )
    try:
        leaderboard.query.processAllAvailable()
        assert collect_sorted(leaderboard.read(), "zone_name", "trips") == [("Elm", 1)]
        (tmp_path / "zone_trips.parquet/_arriving.parquet").rename(
            tmp_path / "zone_trips.parquet/b.parquet"
        )
        leaderboard.query.processAllAvailable()
        assert collect_sorted(leaderboard.read(), "zone_name", "trips") == [("Oak", 2)]
    finally:
        leaderboard.query.stop()


def test_leaderboard_counts_trips_while_lookup_is_empty(spark, tmp_path, outputs):
    for file_name, zones, expected in (
        ("a", [], []),
        ("b", [{"locationid": 1}], [(1, 2)]),
    ):
        pq.write_table(
            make_arrow_table(zones, LOOKUP_SCHEMA), tmp_path / "zone_lookup.parquet"
        )
        write_trip_file(tmp_path, ZONE, file_name, [trip()])
        leaderboard_df = summaries.stream_zone_leaderboard(
            spark, str(tmp_path), outputs.base
        )
        assert collect_sorted(leaderboard_df, "pulocationid", "trips") == expected


@pytest.mark.parametrize(
    "job", [intake.stream_distinct_trips, summaries.stream_hourly_load]
)
def test_stream_leaves_session_config_unchanged(spark, empty_base, job):
    original_conf = spark.conf.getAll
    job(spark, empty_base)
    assert spark.conf.getAll == original_conf
