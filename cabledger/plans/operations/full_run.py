"""Resumable end-to-end pipeline from raw CSV files to persisted reports."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from cabledger.operators.trips import measurable_trips, filter_by_pickup_time
from cabledger.plans.demand.hourly import build_window_load_reports
from cabledger.plans.loading.ingest import ingest
from cabledger.plans.loading.windows import prepare_window, write_window
from cabledger.plans.quality.overview import publish_overview
from cabledger.plans.revenue.rate_codes import benchmark_rate_code_counts
from cabledger.plans.revenue.takings import compute_route_and_tip_metrics
from cabledger.plans.traffic.speed import speed_reports
from cabledger.session import run_concurrently
from cabledger.settings import (
    DEFAULT_RUN_TAG,
    DEFAULT_WINDOW_NUMBER,
    MIDDAY_HOURS,
    TripWindow,
)
from cabledger.sources.csv_files import CsvFiles, get_csv_paths, open_csv
from cabledger.sources.inventory import compute_fingerprint
from cabledger.sources.layouts import COORD, ZONE
from cabledger.sources.lookup import get_lookup_paths, read_lookup
from cabledger.sources.reports import deliver
from cabledger.sources.run_records import RunLog, Stopwatch
from cabledger.sources.tables import (
    create_small_df,
    read_trips,
    read_years,
    write_table,
)
from cabledger.sources.workspace import Outputs

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A pipeline stage with input paths ``reads`` and output path ``writes``.

    ``work`` writes the stage's results and returns its main output.
    """

    work: Callable[[], DataFrame]
    reads: Sequence[str]
    writes: str

    @property
    def name(self) -> str:
        return self.work.__name__

    def run(self, run_log: RunLog) -> int:
        """Run the stage unless it is up to date, and return the row count of its main output.

        The run record is written last, with fingerprints of the files as they were read and written.
        The stage is skipped only if both still match. An interrupted run, a different window number,
        corrupted output or new input data, even data arriving mid-run, therefore triggers a rerun.
        """
        input_fingerprint = compute_fingerprint(run_log.spark, self.reads)
        last_run = run_log.recorded(
            self.name,
            "window_number int, inputs string, outputs string, output_rows bigint",
        )
        same_inputs = last_run and (last_run.window_number, last_run.inputs) == (
            run_log.window_number,
            input_fingerprint,
        )
        if same_inputs and last_run.outputs == compute_fingerprint(
            run_log.spark, [self.writes]
        ):
            logger.info("stage %s is up to date", self.name)
            return last_run.output_rows
        stopwatch = Stopwatch()
        output_rows = self.work().count()
        seconds = stopwatch.seconds
        output_fingerprint = compute_fingerprint(run_log.spark, [self.writes])
        run_log.record(
            self.name,
            seconds,
            output_rows=output_rows,
            inputs=input_fingerprint,
            outputs=output_fingerprint,
        )
        return output_rows


@dataclass(frozen=True)
class FullRun:
    """The full pipeline. Stages exchange data only through persisted tables, so each can be rerun independently."""

    spark: SparkSession
    input_base: str
    outputs: Outputs
    window_number: int = DEFAULT_WINDOW_NUMBER
    run_tag: str = DEFAULT_RUN_TAG
    coord_csv: Sequence[str] = ()
    zone_csv: Sequence[str] = ()
    lookup_csv: Sequence[str] = ()

    def run(self) -> dict[str, int]:
        """Bring every stage up to date, and return the row count of each stage's main output."""
        output_rows = {}
        for stage_group in self._waves():
            counts = run_concurrently(
                self.spark, *(partial(stage.run, self._log) for stage in stage_group)
            )
            output_rows |= {
                stage.name: count for stage, count in zip(stage_group, counts)
            }
        return output_rows

    def _waves(self) -> list[list[Stage]]:
        """Group the stages in dependency order, so that each group depends only on earlier groups."""
        coord_csv = self.coord_csv or get_csv_paths(self.input_base, COORD.name)
        zone_csv = self.zone_csv or get_csv_paths(self.input_base, ZONE.name)
        lookup_paths = self.lookup_csv or get_lookup_paths(self.input_base)
        ingested_path = self.outputs.table(COORD.table)
        report_path = self.outputs.report
        coord_window, zone_window = (
            self.outputs.table(layout.window_table) for layout in (COORD, ZONE)
        )
        return [
            [
                Stage(self.ingest_coord_csv, coord_csv, ingested_path),
                Stage(self.prepare_zone_window, zone_csv, zone_window),
            ],
            [
                Stage(self.prepare_coord_window, [ingested_path], coord_window),
                Stage(
                    self.hourly_load_report, [zone_window], report_path("hourly_load")
                ),
                Stage(self.speed_report, [ingested_path], report_path("speed")),
                Stage(
                    self.rate_code_report,
                    [ingested_path, *coord_csv, *lookup_paths],
                    report_path("rate_codes"),
                ),
            ],
            [
                Stage(
                    self.eda_metrics_report,
                    [coord_window, zone_window, *lookup_paths],
                    self.outputs.metrics("overview"),
                ),
                Stage(
                    self.route_tip_correlation_report,
                    [coord_window, zone_window],
                    report_path("routes_and_tips"),
                ),
            ],
        ]

    def ingest_coord_csv(self) -> DataFrame:
        return ingest(self._coord_files, COORD, self.outputs)

    def prepare_coord_window(self) -> DataFrame:
        """Build the window from the ingested table, which retains every record, to avoid reparsing the CSV files."""
        return write_window(self._ingested(), COORD, self._window, self.outputs)

    def prepare_zone_window(self) -> DataFrame:
        csv_files = open_csv(self.spark, self.input_base, ZONE.name, self.zone_csv)
        return prepare_window(csv_files, ZONE, self._window, self.outputs)

    def eda_metrics_report(self) -> DataFrame:
        return publish_overview(self._prepared(), self._lookup(), self.outputs)

    def route_tip_correlation_report(self) -> DataFrame:
        return write_table(
            compute_route_and_tip_metrics(self._prepared()),
            self.outputs.report("routes_and_tips"),
        )

    def hourly_load_report(self) -> DataFrame:
        reports = build_window_load_reports(
            read_trips(self.spark, self.outputs.tables, ZONE, prepared=True),
            self._window,
        )
        return deliver(self.spark, reports, "hourly_load", self.outputs)[
            "window_busiest_hours"
        ]

    def speed_report(self) -> DataFrame:
        reports = speed_reports(
            measurable_trips(
                filter_by_pickup_time(self._ingested(), hours=MIDDAY_HOURS)
            )
        )
        return deliver(self.spark, reports, "speed", self.outputs)["speed_by_hour"]

    def rate_code_report(self) -> DataFrame:
        variant_counts = benchmark_rate_code_counts(
            self._ingested(), self._coord_files, self._lookup(), self._log
        )
        return write_table(variant_counts, self.outputs.report("rate_codes"))

    @cached_property
    def _coord_files(self) -> CsvFiles:
        """The coordinate CSV files, cached because two stages share them and the headers need only one read."""
        return open_csv(self.spark, self.input_base, COORD.name, self.coord_csv)

    @property
    def _window(self) -> TripWindow:
        return TripWindow.from_number(self.window_number)

    @property
    def _log(self) -> RunLog:
        return RunLog(self.spark, self.outputs, self.window_number, self.run_tag)

    def _lookup(self) -> DataFrame:
        return read_lookup(self.spark, self.input_base, self.lookup_csv)

    def _ingested(self) -> DataFrame:
        return read_trips(self.spark, self.outputs.tables, COORD)

    def _prepared(self) -> dict[int, DataFrame]:
        return read_years(self.spark, self.outputs.tables, prepared=True)


def run_all_reports(
    spark: SparkSession,
    input_base: str,
    output_base: str | None = None,
    window_number: int = DEFAULT_WINDOW_NUMBER,
    run_tag: str = DEFAULT_RUN_TAG,
    coord_csv: Sequence[str] = (),
    zone_csv: Sequence[str] = (),
    lookup_csv: Sequence[str] = (),
) -> DataFrame:
    """Ingest and prepare the CSV files, write the five main reports, and return each stage's row count.

    A rerun with the same output base recomputes only missing or stale outputs.
    """
    outputs = Outputs.under(spark, output_base)
    row_counts = FullRun(
        spark,
        input_base,
        outputs,
        window_number,
        run_tag,
        coord_csv,
        zone_csv,
        lookup_csv,
    ).run()
    return create_small_df(
        spark, row_counts.items(), "stage string, output_rows bigint"
    )
