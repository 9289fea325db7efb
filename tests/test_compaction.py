"""Compaction preserves every row, writes a small number of sorted files, and is safe to interrupt and rerun."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id

from cabledger.operators import ordering
from cabledger.operators.upsert import with_null_received_at
from cabledger.plans.loading.compaction import (
    compact_archive,
    initialize_archive,
    trip_archive,
    trip_archive_compaction,
)
from cabledger.sources.layouts import LATE_TRIP_SCHEMA, PICKUP, ZONE
from cabledger.sources.tables import read_late_trips, read_trips
from tests.compare import assert_same_rows, collect_sorted
from tests.samples import make_df, trip, write_input_base


def test_reports_row_and_file_stats_per_month(spark, tmp_path, outputs):
    first_pickup = datetime(2024, 1, 1)
    last_pickup = datetime(2024, 1, 31, 23)
    late_trips = [
        trip(last_pickup) | {"received_at": datetime(2024, 2, day)} for day in (1, 2, 2)
    ]
    base = write_input_base(
        tmp_path / "in",
        zone_trips=[trip(first_pickup), trip(first_pickup), trip(None)],
        late_zone_trips=late_trips,
    )
    monthly_stats = collect_sorted(trip_archive_compaction(spark, base, outputs.base))
    assert [row[:-1] for row in monthly_stats] == [
        (None, 1, 0, None, None, 1, 1),
        (date(2024, 1, 1), 5, 3, first_pickup, last_pickup, 3, 1),
    ]
    files = sorted(Path(outputs.revisable("trip_archive")).rglob("*.parquet"))
    assert [row[-1] for row in monthly_stats] == [file.stat().st_size for file in files]


def test_files_are_sorted_and_near_target_size_with_skewed_pickup_times(spark, outputs):
    start, target_bytes = datetime(2024, 1, 1), 60_000
    pickups = [
        start + timedelta(seconds=i * 7919 % 2_000_000 * (i % 2)) for i in range(20_000)
    ]
    trips_df = make_df(
        spark, (trip(pickup, total_amount=i / 7) for i, pickup in enumerate(pickups))
    )
    archive = trip_archive(spark, outputs.revisable("archive"))
    initialize_archive(archive, trips_df, make_df(spark, [], LATE_TRIP_SCHEMA))
    compact_archive(archive, target_bytes)
    files = sorted(Path(archive.path).rglob("*.parquet"))
    sizes = [file.stat().st_size for file in files]
    assert (
        max(sizes) <= 2 * target_bytes
        and len(files) <= 1 + 2 * sum(sizes) / target_bytes
    )
    assert [
        pickup for file in files for pickup in pq.read_table(file)[PICKUP].to_pylist()
    ] == sorted(pickups)


def test_compacts_month_into_one_sorted_file_without_single_partition_sort(
    spark, outputs, monkeypatch
):
    pickups = [
        datetime(2024, 1, 1) + timedelta(seconds=i * 7919 % 6000) for i in range(6000)
    ]
    trips_df = make_df(spark, map(trip, pickups))
    archive = trip_archive(spark, outputs.revisable("archive"))
    original_sort = type(trips_df).sortWithinPartitions
    partition_row_counts = []

    def sort_spy(df, *sort_columns):
        partition_row_counts.extend(
            count for _, count in df.groupBy(spark_partition_id()).count().collect()
        )
        return original_sort(df, *sort_columns)

    monkeypatch.setattr(type(trips_df), "sortWithinPartitions", sort_spy)
    monkeypatch.setattr(ordering, "_ROWS_PER_SORT", 250)
    initialize_archive(archive, trips_df, make_df(spark, [], LATE_TRIP_SCHEMA))
    compact_archive(archive)
    assert max(partition_row_counts) < 500
    [file] = Path(archive.path).rglob("*.parquet")
    assert pq.read_table(file)[PICKUP].to_pylist() == sorted(pickups)


def test_interrupted_or_repeated_compaction_does_not_lose_or_duplicate_rows(
    spark, rough_base, tmp_path, stopped_before_completion
):
    trips_df = read_trips(spark, rough_base, ZONE)
    late_trips_df = read_late_trips(spark, rough_base)
    archive = trip_archive(spark, str(tmp_path / "archive"))
    initialize_archive(archive, trips_df, late_trips_df)
    with stopped_before_completion:
        compact_archive(archive)
    for _ in range(2):
        assert_same_rows(
            archive.read(), with_null_received_at(trips_df).union(late_trips_df)
        )
        monthly_stats_df = trip_archive_compaction(
            spark, rough_base, archive_folder=archive.path
        )
    assert (
        sum(row_count for (row_count,) in collect_sorted(monthly_stats_df, "row_count"))
        == trips_df.count() + late_trips_df.count()
    )


def test_empty_archive_reports_no_months(spark, empty_base):
    assert trip_archive_compaction(spark, empty_base).collect() == []
