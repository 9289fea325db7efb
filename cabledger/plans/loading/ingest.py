"""Full-year conversions: CSV ingestion into typed Parquet tables, a unified table, and CSV export."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from cabledger.operators.frames import union_years
from cabledger.session import run_concurrently
from cabledger.sources.csv_files import CsvFiles, CsvFolder, open_csv
from cabledger.sources.csv_trips import (
    is_csv_round_trippable,
    read_trips_csv,
    write_trips_csv,
)
from cabledger.sources.inference import read_inferred
from cabledger.sources.layouts import COORD, ZONE, Layout
from cabledger.sources.tables import (
    create_small_df,
    read_trips,
    read_years,
    write_json,
    write_parquet,
    write_table,
)
from cabledger.sources.workspace import Outputs

_COLUMN_REPORT_SCHEMA = "column_no int, column_name string, inferred_type string, row_count bigint, filled_count bigint"


def ingest(files: CsvFiles, layout: Layout, outputs: Outputs) -> DataFrame:
    """Write all records to the ``<layout>_trips`` table and the names of skipped files to quarantine."""
    trips, skipped_files = read_trips_csv(files, layout)
    write_json(skipped_files, outputs.quarantine(f"{layout.table}_skipped_files"))
    return write_table(trips, outputs.table(layout.table))


def write_year_partitions(
    trips_by_year: Mapping[int, DataFrame], path: str
) -> DataFrame:
    """Write and return a single table, partitioned by year, with the columns of both layouts.

    Each year is written directly to its partition folder. A partitioned write would sort the rows
    first, which doubles the cost.
    """
    trips = union_years(trips_by_year).select(
        *dict.fromkeys(["data_year", *ZONE.columns, *COORD.columns])
    )

    def write_partition(year: int) -> None:
        write_parquet(
            trips.filter(col("data_year") == year).drop("data_year"),
            f"{path}/data_year={year}",
        )

    run_concurrently(
        trips.sparkSession, *(partial(write_partition, year) for year in trips_by_year)
    )
    return (
        trips.sparkSession.read.schema(trips.schema)
        .parquet(path)
        .select(*trips.columns)
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Return the position, name, type, row count and non-null count of each column in ``df``."""
    positional_df = df.toDF(*(f"_{index}" for index in range(len(df.columns))))
    row_count, *non_null_counts = positional_df.agg(
        count("*"), *map(count, positional_df.columns)
    ).first()
    report_rows = (
        (
            index + 1,
            name,
            data_type.removesuffix("_ntz"),
            row_count,
            non_null_counts[index],
        )
        for index, (name, data_type) in enumerate(df.dtypes)
    )
    return create_small_df(df.sparkSession, report_rows, _COLUMN_REPORT_SCHEMA)


def ingest_coord_csv(
    spark: SparkSession,
    input_base: str,
    output_base: str | None = None,
    coord_csv: Sequence[str] = (),
) -> DataFrame:
    """Load the 2015 CSV files into a typed table without filtering out implausible records."""
    return ingest(
        open_csv(spark, input_base, COORD.name, coord_csv),
        COORD,
        Outputs.under(spark, output_base),
    )


def ingest_zone_csv(
    spark: SparkSession,
    input_base: str,
    output_base: str | None = None,
    zone_csv: Sequence[str] = (),
) -> DataFrame:
    """Load the 2024 CSV files into a typed table without filtering out implausible records."""
    return ingest(
        open_csv(spark, input_base, ZONE.name, zone_csv),
        ZONE,
        Outputs.under(spark, output_base),
    )


def ingest_inferred_csv(
    spark: SparkSession,
    input_base: str,
    output_base: str | None = None,
    coord_csv: Sequence[str] = (),
) -> DataFrame:
    """Load the 2015 CSV files with a schema inferred from all rows, and profile each output column."""
    records = read_inferred(open_csv(spark, input_base, COORD.name, coord_csv))
    path = Outputs.under(spark, output_base).table("coord_trips_inferred")
    return describe_columns(write_table(records, path) if records.columns else records)


def unified_trips(
    spark: SparkSession, input_base: str, output_base: str | None = None
) -> DataFrame:
    """Write both years to one table partitioned by ``data_year``; columns missing from a layout are null."""
    return write_year_partitions(
        read_years(spark, input_base),
        Outputs.under(spark, output_base).table("unified_trips"),
    )


def export_zone_csv(
    spark: SparkSession, input_base: str, output_base: str | None = None
) -> DataFrame:
    """Export the 2024 trips to a folder of CSV files and return the trips read back from it.

    Every exported trip round-trips unchanged. Trips that cannot, such as those with a line break
    in the flag column, are written to ``quarantine/unexported_zone_trips`` instead.
    """
    outputs = Outputs.under(spark, output_base)
    trips = read_trips(spark, input_base, ZONE)
    folder = outputs.export("zone_csv")
    run_concurrently(
        spark,
        partial(
            write_trips_csv, trips.filter(is_csv_round_trippable(ZONE)), folder, ZONE
        ),
        partial(
            write_parquet,
            trips.filter(~is_csv_round_trippable(ZONE)),
            outputs.quarantine("unexported_zone_trips"),
        ),
    )
    return read_trips_csv(CsvFolder(spark, folder), ZONE).trips
