"""Per-run job metrics, stored as JSON records."""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession

from cabledger.settings import DEFAULT_RUN_TAG, DEFAULT_WINDOW_NUMBER
from cabledger.sources import filesystem
from cabledger.sources.tables import create_small_df, write_json
from cabledger.sources.workspace import Outputs

_STANDARD_FIELDS = "job_name string, window_number int, run_tag string, application_id string, execution_time_seconds double"
_SQL_TYPES = {bool: "boolean", int: "bigint", float: "double", str: "string"}

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stopwatch:
    """Measures the time elapsed since its creation."""

    started: float = field(default_factory=time.perf_counter)

    @property
    def seconds(self) -> float:
        return time.perf_counter() - self.started


@dataclass(frozen=True)
class RunLog:
    """Reads and writes one run's records under ``metrics/<job>/<run tag>``, leaving other run tags untouched."""

    spark: SparkSession
    outputs: Outputs
    window_number: int = DEFAULT_WINDOW_NUMBER
    run_tag: str = DEFAULT_RUN_TAG

    def record(
        self, job_name: str, seconds: float, **metrics: bool | int | float | str
    ) -> DataFrame:
        """Write the standard fields and the job-specific ``metrics``, and return the stored record."""
        metric_fields = (
            f"{name} {_SQL_TYPES[type(value)]}" for name, value in metrics.items()
        )
        standard_values = (
            job_name,
            self.window_number,
            self.run_tag,
            self.spark.conf.get("spark.app.id"),
            seconds,
        )
        record_df = create_small_df(
            self.spark,
            [(*standard_values, *metrics.values())],
            ", ".join([_STANDARD_FIELDS, *metric_fields]),
        )
        logger.info("%s took %.2f s: %s", job_name, seconds, metrics)
        return write_json(record_df, self.outputs.metrics(job_name, self.run_tag))

    def recorded(self, job_name: str, schema: str) -> Row | None:
        """Read a job's stored record with the DDL ``schema``, or return None if there is no record."""
        path = self.outputs.metrics(job_name, self.run_tag)
        return (
            self.spark.read.schema(schema).json(path).first()
            if filesystem.exists(self.spark, path)
            else None
        )
