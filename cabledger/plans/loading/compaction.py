"""Compaction of the trip archive's small nightly delivery files into fewer files clustered by pickup time."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    month,
    regexp_extract,
    regexp_replace,
    xxhash64,
    year,
    zeroifnull,
)

from cabledger.functions.clock import date_of, month_start
from cabledger.operators.ordering import GroupSize, range_partition_by_group
from cabledger.operators.upsert import with_null_received_at
from cabledger.session import tune_for_many_folders, settings_applied
from cabledger.sources.inventory import list_files
from cabledger.sources.layouts import LATE_TRIP_SCHEMA, PICKUP, ZONE
from cabledger.sources.revisable import RevisableTable
from cabledger.sources.tables import create_small_df, read_late_trips, read_trips
from cabledger.sources.workspace import Outputs, checkpointed

TARGET_FILE_BYTES = 128 * 1024 * 1024
# Keep Arrow batches small so that a file's packed blocks of rows reach Python a few at a time.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def trip_archive(spark: SparkSession, path: str) -> RevisableTable:
    """Open the archive of all trip versions, partitioned by pickup month (e.g. 202403, or 0 for null pickups)."""
    pickup_date = date_of(PICKUP)
    return RevisableTable(
        spark,
        path,
        LATE_TRIP_SCHEMA,
        part=zeroifnull(year(pickup_date) * 100 + month(pickup_date)),
    )


def initialize_archive(
    archive: RevisableTable, trips: DataFrame, late_trips: DataFrame
) -> None:
    """Populate the archive with ``trips`` and ``late_trips``, writing each late delivery to separate files."""
    # A task that writes to many folders must sort its rows. Rebalancing the inputs separately
    # limits that sort to the few late rows.
    originals, deliveries = (
        archive.with_part(df)
        .withColumn("delivery", _delivery_folder_name())
        .hint("rebalance", "part", "delivery")
        for df in (with_null_received_at(trips), late_trips)
    )
    archive.store(
        originals.union(deliveries), parts=None, subfolders=["delivery"], sort=False
    )


def compact_archive(
    archive: RevisableTable, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Rewrite each month as files of about ``target_bytes``, range-partitioned by pickup time.

    A month of up to 1.5 times the target size becomes a single file. One range sort covers all months.
    Ties on pickup time are broken by row position in the source files, so even many duplicates can be split.
    Each task holds at most one file's data, compressed. New files become visible only once all are written.
    """
    archived_trips = archive.read()
    if archived_trips.isEmpty():
        return
    file_stats = archived_trips.groupBy(
        "_metadata.file_path", "_metadata.file_size"
    ).count()
    # Small files are mostly overhead, so estimate bytes per row from the file with the most rows.
    month_bytes = expr("sum(count) * max_by(file_size / count, count)")
    month_sizes = {
        partition: GroupSize(
            row_count,
            (
                math.ceil(size_bytes / target_bytes)
                if size_bytes > 1.5 * target_bytes
                else 1
            ),
        )
        for partition, row_count, size_bytes in file_stats.groupBy(
            _partition_from_file_path()
        )
        .agg(F.sum("count"), month_bytes)
        .collect()
    }
    keyed_trips = archived_trips.withColumns(
        {"part": archive.part, "place": xxhash64("_metadata")}
    )
    with settings_applied(archive.spark, _SMALL_ARROW_BATCH_CONF):
        archive.store(
            range_partition_by_group(keyed_trips, "part", PICKUP, "place", month_sizes),
            parts=None,
            sort=False,
        )
    archive.remove_superseded()


def get_partition_file_stats(archive: RevisableTable) -> DataFrame:
    """Return the current ``files`` and ``bytes`` totals per ``part``, using only the file listing."""
    folders = archive.folders()
    if not folders:
        return create_small_df(
            archive.spark, [], "part int, files bigint, bytes bigint"
        )
    with tune_for_many_folders(archive.spark):
        files_by_partition = list_files(archive.spark, folders).groupBy(
            _partition_from_file_path()
        )
    return checkpointed(
        files_by_partition.agg(
            count("*").alias("files"), F.sum("file_size").alias("bytes")
        )
    )


def trip_archive_compaction(
    spark: SparkSession,
    input_base: str,
    output_base: str | None = None,
    archive_folder: str | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the trip archive and report each month's row count and its file counts before and after.

    If the archive does not exist, it is first initialized with the 2024 trips and the late deliveries.
    Superseded files are deleted if this run wrote them; ``cabledger superseded`` lists any others.
    """
    archive = trip_archive(
        spark,
        archive_folder or Outputs.under(spark, output_base).revisable("trip_archive"),
    )
    if not archive.exists():
        initialize_archive(
            archive,
            read_trips(spark, input_base, ZONE),
            read_late_trips(spark, input_base),
        )
    stats_before = get_partition_file_stats(archive).selectExpr(
        "part", "files AS files_before"
    )
    compact_archive(archive, target_bytes)
    stats_after = get_partition_file_stats(archive).toDF(
        "part", "files_after", "bytes_after"
    )
    monthly_stats = (
        archive.read()
        .groupBy(archive.part.alias("part"), month_start(PICKUP).alias("pickup_month"))
        .agg(
            count("*").alias("row_count"),
            count("received_at").alias("late_rows"),
            F.min(PICKUP).alias("first_pickup"),
            F.max(PICKUP).alias("last_pickup"),
        )
    )
    return (
        monthly_stats.join(stats_before, "part").join(stats_after, "part").drop("part")
    )


def _partition_from_file_path() -> Column:
    return (
        regexp_extract("file_path", r".*/part=(-?\d+)/revision=", 1)
        .cast("int")
        .alias("part")
    )


def _delivery_folder_name() -> Column:
    """Build a folder name from the digits of ``received_at``, so that it is valid on any file system."""
    return coalesce(
        regexp_replace(col("received_at").cast("string"), r"\D", ""), lit("original")
    )
