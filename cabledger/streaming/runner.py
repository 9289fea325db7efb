"""Shared sources, sinks and query startup helpers for the streaming jobs.

No stream uses a watermark, because trips arrive weeks late and none may be dropped. Spark can replay
the last micro-batch on restart, so each sink is idempotent and replaces that batch's earlier output.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from cabledger.session import tune_for_many_folders, settings_applied
from cabledger.sources import filesystem
from cabledger.sources.layouts import Layout
from cabledger.sources.revisable import RevisableTable
from cabledger.sources.tables import create_small_df, get_table_path
from cabledger.sources.workspace import Outputs

MAX_BATCH_BYTES = 64 * 1024**3


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger settings.

    With an ``interval`` such as "5 minutes", the stream runs indefinitely. Without one, it processes
    the available files and stops.

    A summary's state holds about ten thousand rows per year. Every batch writes files for each of the
    ``state_partitions``, so a cluster's usual thousands would only add overhead. The count is fixed on first start.
    """

    interval: str | None = None
    max_batch_bytes: int = MAX_BATCH_BYTES
    state_partitions: int = 4

    def reader(self, spark: SparkSession) -> DataStreamReader:
        return spark.readStream.options(
            maxBytesPerTrigger=self.max_batch_bytes, recursiveFileLookup=True
        )

    @property
    def trigger(self) -> dict[str, str | bool]:
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )


AVAILABLE_NOW = Pace()


@dataclass(frozen=True)
class StreamingTable:
    """A streaming query paired with a ``read`` function that returns its output so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def when_caught_up(self) -> DataFrame:
        """Wait for an ``availableNow`` query to finish, then read the table. An interrupt also stops the query."""
        try:
            self.query.awaitTermination()
        finally:
            self.query.stop()
        return self.read()


@dataclass(frozen=True, eq=False)
class BatchTable:
    """A Parquet table partitioned by ``batch_id``, nested under ``day=<n>`` partitions if ``day`` is set."""

    spark: SparkSession
    outputs: Outputs
    name: str
    schema: StructType
    day: Column | None = None

    def put(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch idempotently, overwriting the output of any earlier attempt."""
        partition_cols = ({} if self.day is None else {"day": self.day}) | {
            "batch_id": lit(batch_id)
        }
        output_df = (
            df.withColumns(partition_cols)
            if self.day is None
            else df.withColumns(partition_cols).hint("rebalance", "day")
        )
        writer = output_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        with tune_for_many_folders(df.sparkSession):
            writer.partitionBy(*partition_cols).parquet(self.outputs.table(self.name))

    def read(self) -> DataFrame:
        path = self.outputs.table(self.name)
        return self._scan([path] if filesystem.exists(self.spark, path) else []).select(
            *self.schema.names
        )

    def same_days_before(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Read rows from earlier batches for the days in ``df``, without listing files in other day partitions."""
        path = self.outputs.table(self.name)
        stored_days = {
            day
            for (day,) in filesystem.list_partition_values(self.spark, path, day=None)
        }
        days = stored_days and stored_days.intersection(
            day for (day,) in df.select(self.day).distinct().collect()
        )
        existing_df = self._scan([f"{path}/day={day}" for day in days]).filter(
            col("batch_id") < batch_id
        )
        return existing_df.select(*self.schema.names)

    def _scan(self, paths: list[str]) -> DataFrame:
        schema = f"{self.schema.toNullable().toDDL()}, batch_id bigint"
        if not paths:
            return create_small_df(self.spark, [], schema)
        with tune_for_many_folders(self.spark):
            return (
                self.spark.read.schema(schema)
                .option("basePath", self.outputs.table(self.name))
                .parquet(*paths)
            )


def stream_trips(
    spark: SparkSession,
    input_base: str,
    layout: Layout,
    trigger_config: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Read a trip table's Parquet files as a stream."""
    path = get_table_path(input_base, layout.table)
    if filesystem.is_file(spark, path):
        # The file source requires a directory or glob, so convert a single-file path to a glob.
        path = re.sub(r"(\w)$", r"[\1]", path)
    return trigger_config.reader(spark).schema(layout.schema).parquet(path)


def start_summary_stream(
    totals: DataFrame,
    finalize: Callable[[DataFrame], DataFrame],
    outputs: Outputs,
    name: str,
    trigger_config: Pace,
) -> StreamingTable:
    """After each batch, apply ``finalize`` to a streaming aggregate and write a new revision of the table ``name``.

    Complete output mode emits all of ``totals`` on every trigger, which suits time-keyed aggregates whose
    size is independent of the number of trips. Readers always see a complete revision, and the previous
    one is retained for in-flight reads.
    """
    table = RevisableTable(
        totals.sparkSession, outputs.revisable(name), finalize(totals).schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.create(finalize(batch_df))
        table.remove_superseded(spare=1)

    with settings_applied(
        totals.sparkSession,
        {"spark.sql.shuffle.partitions": str(trigger_config.state_partitions)},
    ):
        return StreamingTable(
            _start_query(
                totals, "complete", write_batch, outputs, name, trigger_config
            ),
            table.read,
        )


def start_append_stream(
    stream_df: DataFrame,
    transform: Callable[[DataFrame, int], DataFrame],
    table: BatchTable,
    trigger_config: Pace,
) -> StreamingTable:
    """Call ``transform`` with each micro-batch and its ID, and append the result to ``table``."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.put(transform(batch_df, batch_id), batch_id)

    return StreamingTable(
        _start_query(
            stream_df, "append", write_batch, table.outputs, table.name, trigger_config
        ),
        table.read,
    )


def _start_query(
    stream_df: DataFrame,
    mode: str,
    write_batch: Callable[[DataFrame, int], None],
    outputs: Outputs,
    name: str,
    trigger_config: Pace,
) -> StreamingQuery:
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", outputs.progress(name)
    )
    return writer.foreachBatch(write_batch).trigger(**trigger_config.trigger).start()
