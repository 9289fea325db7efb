"""Read and write trips as CSV with an explicit layout.

CSV fields are mapped by position, so a file with a different layout would silently misalign columns.
Each file's header is therefore validated, and files that fail are skipped and reported.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, raise_error, when

from cabledger.functions.csv_text import CSV_OPTIONS, read_as
from cabledger.operators.frames import with_column_evaluated_once
from cabledger.operators.joins import skew_safe_join
from cabledger.sources.csv_files import CsvFiles
from cabledger.sources.layouts import DROPOFF, PICKUP, Layout

_MAX_FILES_IN_FILTER = 200

logger = logging.getLogger(__name__)


class CsvTrips(NamedTuple):
    trips: DataFrame
    skipped_files: DataFrame


def read_trips_csv(
    files: CsvFiles, layout: Layout, line_hint: str | None = None
) -> CsvTrips:
    """Return the trips from files whose header matches ``layout``, and the names of the skipped files.

    Each data line produces a row, with null for any field that is missing, empty or malformed.
    Lines with no match for the regex ``line_hint`` are filtered out.
    """
    skipped_files = files.misfit_files(layout.header)
    raw_fields = exclude_skipped_files(
        files.fields(layout.columns, line_hint), skipped_files, layout
    )
    return CsvTrips(parse_trips(raw_fields, layout), skipped_files)


def build_typed_columns(layout: Layout) -> dict[str, Column]:
    """Build expressions that parse each column of ``layout`` from the string column of the same name."""
    return {
        field.name: read_as(field.name, field.dataType.simpleString())
        for field in layout.schema
    }


def parse_trips(raw_fields: DataFrame, layout: Layout) -> DataFrame:
    """Parse string fields into typed trips. Pickup time is parsed first, so filtering on it avoids parsing the rest."""
    typed_columns = build_typed_columns(layout)
    with_pickup_time = with_column_evaluated_once(
        raw_fields.select(*layout.columns), PICKUP, typed_columns.pop(PICKUP)
    )
    return with_pickup_time.withColumns(typed_columns)


def exclude_skipped_files(
    df: DataFrame, skipped_files: DataFrame, layout: Layout
) -> DataFrame:
    """Drop rows that come from ``skipped_files``, logging a warning if any files are skipped.

    A short file list becomes a filter pushed down to the scan; a longer one uses an anti join.
    """
    file_names = [name for (name,) in skipped_files.take(_MAX_FILES_IN_FILTER + 1)]
    if not file_names:
        return df
    logger.warning(
        "skipping the CSV files without the %s layout's header, such as %s",
        layout.name,
        file_names[0],
    )
    if len(file_names) <= _MAX_FILES_IN_FILTER:
        return df.filter(~col("file_name").isin(file_names))
    return skew_safe_join(df, skipped_files, ["file_name"], "left_anti")


def is_csv_round_trippable(layout: Layout) -> Column:
    """Check whether a trip can be written to CSV and read back unchanged.

    The format cannot represent empty strings, strings containing line breaks or NUL, non-finite numbers,
    or years outside 0001-9999.
    """
    invalid_conditions = {
        "string": r"{0} RLIKE r'\A\z|[\r\n\x00]'",
        "double": "NOT abs({0}) < double('inf')",
        "timestamp_ntz": "{0} NOT BETWEEN TIMESTAMP_NTZ '0001-01-01' AND TIMESTAMP_NTZ '9999-12-31 23:59:59.999999'",
    }
    checks = (
        invalid_conditions.get(field.dataType.simpleString(), "false").format(
            field.name
        )
        for field in layout.schema
    )
    return expr(f"({' OR '.join(checks)}) IS NOT TRUE")


def write_trips_csv(trips: DataFrame, path: str, layout: Layout) -> None:
    """Overwrite the directory ``path`` with CSV files in ``layout``, each with a header.

    The write raises an error if any trip fails ``is_csv_round_trippable``, to prevent silent data corruption.
    """
    trips = trips.filter(
        when(is_csv_round_trippable(layout), True).otherwise(
            raise_error("CSV cannot carry one of the trips")
        )
    )
    # Casting to string writes fractional seconds only when present; a timestamp format would always write them.
    timestamp_strings = {name: col(name).cast("string") for name in (PICKUP, DROPOFF)}
    writer = (
        trips.withColumns(timestamp_strings)
        .select(*layout.columns)
        .write.mode("overwrite")
        .options(**CSV_OPTIONS)
    )
    writer.csv(
        path, header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
