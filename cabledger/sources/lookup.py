"""Read the zone lookup from its Parquet table or from the manually edited CSV file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trim, when

from cabledger.functions.csv_text import INTEGER_TEXT, is_blank
from cabledger.sources import filesystem
from cabledger.sources.csv_files import (
    CsvFiles,
    get_csv_paths,
    with_csv_fields,
    open_csv,
)
from cabledger.sources.layouts import LOOKUP_SCHEMA
from cabledger.sources.tables import get_table_path


def parse_lookup(csv_file: CsvFiles) -> DataFrame:
    """Parse each data line into ``line_no`` and the lookup columns.

    All fields are read as strings. An ID that is not an integer after trimming becomes null and
    never matches in a join, whereas a plain cast would fail the job.
    """
    names = LOOKUP_SCHEMA.fieldNames()
    trimmed_id = trim("locationid")
    parsed_id = when(trimmed_id.rlike(INTEGER_TEXT), trimmed_id.try_cast("bigint"))
    lookup_df = with_csv_fields(
        csv_file.numbered_lines().filter("line_no != 1").filter(~is_blank("raw_line")),
        names,
    )
    return lookup_df.select("line_no", *names).withColumn("locationid", parsed_id)


def get_lookup_paths(input_base: str) -> tuple[str, ...]:
    """Return all paths under ``input_base`` that ``read_lookup`` may read."""
    return get_table_path(input_base, "zone_lookup"), *get_csv_paths(
        input_base, "lookup"
    )


def read_lookup_csv(
    spark: SparkSession, input_base: str, lookup_csv: Sequence[str] = ()
) -> DataFrame:
    return parse_lookup(open_csv(spark, input_base, "lookup", lookup_csv))


def read_lookup(
    spark: SparkSession, input_base: str, lookup_csv: Sequence[str] = ()
) -> DataFrame:
    """Read ``lookup_csv`` if given, otherwise the ``zone_lookup`` table, falling back to the CSV in ``input_base``."""
    path = get_table_path(input_base, "zone_lookup")
    if not lookup_csv and filesystem.exists(spark, path):
        return spark.read.schema(LOOKUP_SCHEMA).parquet(path)
    return read_lookup_csv(spark, input_base, lookup_csv).drop("line_no")
