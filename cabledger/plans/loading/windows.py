"""Loading of raw CSV files into tables filtered to a window of pickup hours and days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cabledger.operators.trips import filter_by_pickup_time, with_window_keys
from cabledger.settings import DEFAULT_WINDOW_NUMBER, TripWindow
from cabledger.sources.csv_files import CsvFiles, open_csv
from cabledger.sources.csv_trips import read_trips_csv
from cabledger.sources.layouts import COORD, ZONE, Layout
from cabledger.sources.tables import write_json, write_table
from cabledger.sources.workspace import Outputs


def prepare_window(
    files: CsvFiles, layout: Layout, window: TripWindow, outputs: Outputs
) -> DataFrame:
    """Write the trips in ``window`` using ``write_window``, and the names of skipped files to quarantine."""
    timestamp_regex = _build_timestamp_regex(
        layout.year, window.hours, _get_window_days(layout, window)
    )
    trips, skipped_files = read_trips_csv(files, layout, line_hint=timestamp_regex)
    write_json(
        skipped_files, outputs.quarantine(f"{layout.window_table}_skipped_files")
    )
    return write_window(trips, layout, window, outputs)


def write_window(
    trips: DataFrame, layout: Layout, window: TripWindow, outputs: Outputs
) -> DataFrame:
    """Write trips picked up in the layout's year and within ``window`` to the ``<layout>_window`` table.

    The layout's ``window_keys`` are added as columns, and the table is partitioned by the last of them.
    """
    window_trips = with_window_keys(
        filter_by_pickup_time(
            trips, layout.year, window.hours, _get_window_days(layout, window)
        ),
        layout,
    )
    return write_table(
        window_trips,
        outputs.table(layout.window_table),
        partition_by=layout.window_keys[-1:],
        compact=True,
    )


def _get_window_days(layout: Layout, window: TripWindow) -> Sequence[int] | None:
    return window.days if layout.windowed_by_day else None


def _build_timestamp_regex(
    year: int, hours: Sequence[int], days: Sequence[int] | None
) -> str:
    """Build a prefilter regex for timestamps in the window. Most lines do not match and can skip parsing."""

    def build_alternation(numbers: Sequence[int] | None) -> str:
        return (
            ".."
            if numbers is None
            else f"(?:{'|'.join(f'{number:02d}' for number in numbers)})"
        )

    return f"{year}-..-{build_alternation(days)} {build_alternation(hours)}:"


def prepare_coord_window(
    spark: SparkSession,
    input_base: str,
    output_base: str | None = None,
    window_number: int = DEFAULT_WINDOW_NUMBER,
    coord_csv: Sequence[str] = (),
) -> DataFrame:
    """Load trips from the 2015 CSV files that were picked up during the window's hours, on any day."""
    files = open_csv(spark, input_base, COORD.name, coord_csv)
    outputs = Outputs.under(spark, output_base)
    return prepare_window(files, COORD, TripWindow.from_number(window_number), outputs)


def prepare_zone_window(
    spark: SparkSession,
    input_base: str,
    output_base: str | None = None,
    window_number: int = DEFAULT_WINDOW_NUMBER,
    zone_csv: Sequence[str] = (),
) -> DataFrame:
    """Load trips from the 2024 CSV files that were picked up during the window's days and hours."""
    files = open_csv(spark, input_base, ZONE.name, zone_csv)
    outputs = Outputs.under(spark, output_base)
    return prepare_window(files, ZONE, TripWindow.from_number(window_number), outputs)
