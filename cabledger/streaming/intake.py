"""Exactly-once streaming ingestion into trip tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, min_by, monotonically_increasing_id, when

from cabledger.functions.clock import day_of_year
from cabledger.functions.csv_text import is_header
from cabledger.operators.trips import filter_by_pickup_time, with_window_keys
from cabledger.sources.csv_files import get_csv_paths, with_csv_fields, split_lines
from cabledger.sources.csv_trips import parse_trips, exclude_skipped_files
from cabledger.sources.layouts import PICKUP, ZONE, Layout
from cabledger.sources.tables import write_json
from cabledger.sources.workspace import Outputs
from cabledger.streaming.runner import (
    AVAILABLE_NOW,
    BatchTable,
    StreamingTable,
    Pace,
    start_append_stream,
    stream_trips,
)


def start_csv_ingest(
    spark: SparkSession,
    input_dir: str,
    outputs: Outputs,
    layout: Layout = ZONE,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingTable:
    """Append trips for the layout's year from CSV files in ``input_dir``. Files must arrive atomically.

    Files are read as text and then parsed with the layout's schema, since the CSV source would either
    drop a header unchecked or fail the stream on it. Each micro-batch contains whole files, so it can
    validate their headers. Skipped files are listed in a quarantine directory.
    """
    name = f"live_{layout.table}"
    skipped_path = outputs.quarantine(f"{name}_skipped_files")

    def parse_lines(lines_df: DataFrame) -> DataFrame:
        """Parse lines into trips. Headers and blank lines have no pickup time, so the year filter drops them."""
        trips_df = parse_trips(with_csv_fields(lines_df, layout.columns), layout)
        return with_window_keys(filter_by_pickup_time(trips_df, layout.year), layout)

    def validate_and_parse_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        ranked_df = batch_df.withColumn(
            "rank", when(col("split_start") == 0, monotonically_increasing_id())
        )
        header_checks_df = ranked_df.groupBy("file_name").agg(
            min_by(is_header("raw_line", layout.header), "rank").alias("fits")
        )
        invalid_files_df = header_checks_df.filter("fits IS NOT TRUE").select(
            "file_name"
        )
        skipped_files_df = write_json(
            invalid_files_df, f"{skipped_path}/batch_id={batch_id}"
        )
        return parse_lines(exclude_skipped_files(batch_df, skipped_files_df, layout))

    stream_df = split_lines(pace.reader(spark).text(input_dir))
    return start_append_stream(
        stream_df,
        validate_and_parse_batch,
        BatchTable(spark, outputs, name, parse_lines(stream_df).schema),
        pace,
    )


def start_deduplication(
    trips_df: DataFrame,
    outputs: Outputs,
    name: str,
    layout: Layout = ZONE,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingTable:
    """Append deduplicated records to the table ``name``, regardless of how late duplicates arrive.

    The stream is stateless and deduplicates against the target table. Duplicates share a pickup time, so each
    batch is compared only with the matching day partitions. Duplicates within a batch are reduced before any shuffle.
    """
    table = BatchTable(
        trips_df.sparkSession,
        outputs,
        name,
        trips_df.schema,
        day=day_of_year(PICKUP, layout.year),
    )

    def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        return batch_df.distinct().subtract(table.same_days_before(batch_df, batch_id))

    return start_append_stream(trips_df, deduplicate_batch, table, pace)


def stream_csv_ingest(
    spark: SparkSession,
    input_base: str,
    output_base: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest new 2024 CSV files from the ``zone_csv`` directory into the trip table."""
    input_dir, _ = get_csv_paths(input_base, ZONE.name)
    return start_csv_ingest(
        spark, input_dir, Outputs.under(spark, output_base), ZONE, pace
    ).when_caught_up()


def stream_distinct_trips(
    spark: SparkSession,
    input_base: str,
    output_base: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest new 2024 trips, dropping duplicate records resent by meters."""
    trips_df = stream_trips(spark, input_base, ZONE, pace)
    outputs = Outputs.under(spark, output_base)
    return start_deduplication(
        trips_df, outputs, "live_distinct_trips", ZONE, pace
    ).when_caught_up()
