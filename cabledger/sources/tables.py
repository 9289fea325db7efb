"""Readers for the input tables, and writers for Parquet tables and JSON documents."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import when
from pyspark.sql.types import IntegerType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from cabledger.sources.layouts import LATE_TRIP_SCHEMA, LAYOUTS, Layout

ACCEPTED, QUARANTINED = "accepted", "quarantined"


def get_table_path(input_base: str, name: str) -> str:
    """Return the path of the Parquet file or directory for the table ``name``."""
    return f"{input_base.rstrip('/')}/{name}.parquet"


def read_raw_table(spark: SparkSession, input_base: str, name: str) -> DataFrame:
    """Read a table with the schema stored in its files, for jobs that profile those files."""
    return spark.read.parquet(get_table_path(input_base, name))


def read_trips(
    spark: SparkSession, input_base: str, layout: Layout, prepared: bool = False
) -> DataFrame:
    """Read the layout's trip table or, if ``prepared``, its window table, which includes the ``window_keys``."""
    key_fields = (
        [StructField(key, IntegerType()) for key in layout.window_keys]
        if prepared
        else []
    )
    path = get_table_path(input_base, layout.window_table if prepared else layout.table)
    return spark.read.schema(StructType([*layout.schema, *key_fields])).parquet(path)


def read_years(
    spark: SparkSession, input_base: str, prepared: bool = False
) -> dict[int, DataFrame]:
    """Read the trips for every layout, keyed by year."""
    return {
        layout.year: read_trips(spark, input_base, layout, prepared)
        for layout in LAYOUTS
    }


def read_late_trips(spark: SparkSession, input_base: str) -> DataFrame:
    return spark.read.schema(LATE_TRIP_SCHEMA).parquet(
        get_table_path(input_base, "late_zone_trips")
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a single-partition DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(1)


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), compact: bool = False
) -> None:
    """Overwrite the Parquet table at ``path`` with ``rows``.

    ``compact`` adds a shuffle to produce evenly sized files: Spark coalesces small partitions and splits
    skewed ones. Use it when each task would otherwise write small files to many partition directories.
    """
    output_df = rows.hint("rebalance", *partition_by) if compact else rows
    writer = output_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy(*partition_by).parquet(path)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), compact: bool = False
) -> DataFrame:
    """Write ``rows`` with ``write_parquet`` and read the table back, preserving the column order."""
    write_parquet(rows, path, partition_by, compact)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .to(rows.schema.toNullable())
    )


def write_with_quarantine(rows: DataFrame, is_valid: Column, path: str) -> DataFrame:
    """Write valid rows to the ``status=accepted`` partition and the rest to ``status=quarantined``.

    Both partitions are overwritten in a single pass and commit, so every row is always in exactly one of them.
    """
    status = when(is_valid, ACCEPTED).otherwise(QUARANTINED)
    return write_table(rows.withColumn("status", status), path, partition_by=["status"])


def write_json(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the directory at ``path`` with ``rows`` as JSON Lines and read the result back."""
    rows.write.mode("overwrite").json(path, ignoreNullFields=False)
    return rows.sparkSession.read.schema(rows.schema).json(path)
