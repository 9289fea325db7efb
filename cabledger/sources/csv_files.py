"""CSV sources, stored either as raw files or as a Parquet archive with one row per line.

Both sources expose raw lines and share one parser. Fields remain strings here; ``csv_trips`` and
``inference`` cast them to their types.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, expr, get, xxhash64

from cabledger.functions.csv_text import is_blank, is_header, split_fields
from cabledger.functions.paths import decode_file_path
from cabledger.operators.frames import with_column_evaluated_once
from cabledger.operators.joins import skew_safe_join
from cabledger.sources import filesystem
from cabledger.sources.tables import get_table_path
from cabledger.sources.workspace import checkpointed

LINE_SCHEMA = "file_name string, line_no bigint, raw_line string"
# A line is identified by its file, the byte offset of its input split, and its zero-based index in that split.
LINE_POSITION_COLUMNS = ("file_name", "split_start", "position")

# With this partition size and file open cost, Spark neither splits files nor packs several into one task.
_TASK_PER_FILE_CONF = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}


class CsvFiles(ABC):
    """Common interface for raw and archived CSV sources."""

    @abstractmethod
    def placed_lines(self) -> DataFrame:
        """Return every ``raw_line`` with its ``LINE_POSITION_COLUMNS``, in a single scan."""

    @abstractmethod
    def numbered_lines(self) -> DataFrame:
        """Return every line in ``LINE_SCHEMA``. May materialise a copy, so it suits small files such as the lookup."""

    @abstractmethod
    def _read_first_lines(self) -> DataFrame:
        """Read the rows that ``first_lines`` caches."""

    @cached_property
    def first_lines(self) -> DataFrame:
        """Each ``file_name`` with its first line as ``raw_line``, or null if missing. Cached after the first read."""
        return checkpointed(self._read_first_lines())

    def misfit_files(self, header: str) -> DataFrame:
        """Return the ``file_name`` of each file whose first line is missing or does not match ``header``."""
        return self.first_lines.filter(
            ~is_header("raw_line", header).eqNullSafe(True)
        ).select("file_name")

    def fields(
        self, column_names: Sequence[str], line_pattern: str | None = None
    ) -> DataFrame:
        """Parse each data line into fields, mapped to ``column_names`` by position.

        Lines with no match for the regex ``line_pattern`` are filtered out before parsing.
        """
        lines = self.placed_lines().filter(is_data_line())
        return with_csv_fields(
            (
                lines.filter(col("raw_line").rlike(line_pattern))
                if line_pattern
                else lines
            ),
            column_names,
        )


class CsvFolder(CsvFiles):
    """CSV source backed by file, directory or glob paths. Spark splits large uncompressed files."""

    def __init__(self, spark: SparkSession, *paths: str) -> None:
        self.spark, self.paths = spark, list(paths)
        # List the files once, so a late-arriving file is never loaded without header validation.
        self._text = self._scan(spark)

    def placed_lines(self) -> DataFrame:
        return split_lines(self._text).withColumn("position", _position_in_split())

    def numbered_lines(self) -> DataFrame:
        lines = checkpointed(self.placed_lines())
        return with_line_numbers(lines, lines)

    def _read_first_lines(self) -> DataFrame:
        """Read only the first line, with one task per file. Uses an RDD because DataFrames have no per-partition limit."""
        session = self.spark.newSession()
        for key, value in (self.spark.conf.getAll | _TASK_PER_FILE_CONF).items():
            if key.startswith("fs.") or key in _TASK_PER_FILE_CONF:
                session.conf.set(key, value)
        lines = split_lines(self._scan(session))
        first_rows = self.spark.createDataFrame(
            lines.rdd.mapPartitions(lambda rows: islice(rows, 1)), lines.schema
        )
        return (
            first_rows.filter("split_start = 0").drop("split_start").hint("rebalance")
        )

    def _scan(self, session: SparkSession) -> DataFrame:
        return session.read.text(self.paths, recursiveFileLookup=True)


class CsvArchive(CsvFiles):
    """CSV source backed by a DataFrame of archived ``lines`` in ``LINE_SCHEMA``."""

    def __init__(self, lines: DataFrame) -> None:
        self.lines = lines

    def placed_lines(self) -> DataFrame:
        return self.lines.selectExpr(
            "file_name", "0L AS split_start", "raw_line", "line_no - 1 AS position"
        )

    def numbered_lines(self) -> DataFrame:
        return self.lines

    def _read_first_lines(self) -> DataFrame:
        """Scan file names and first lines separately to avoid reading the text of the remaining lines."""
        combined = self.lines.filter("line_no = 1").unionByName(
            self.lines.select("file_name"), allowMissingColumns=True
        )
        return combined.groupBy("file_name").agg(
            get(collect_list("raw_line"), 0).alias("raw_line")
        )


def get_csv_paths(input_base: str, dataset: str) -> tuple[str, str]:
    """Return the paths of the raw directory ``<dataset>_csv`` and the archive table ``<dataset>_csv_lines``."""
    return f"{input_base.rstrip('/')}/{dataset}_csv", get_table_path(
        input_base, f"{dataset}_csv_lines"
    )


def open_csv(
    spark: SparkSession, input_base: str, dataset: str, paths: str | Sequence[str] = ()
) -> CsvFiles:
    """Open ``paths`` if given. Otherwise open the raw directory of ``dataset``, falling back to its archive."""
    if paths:
        return CsvFolder(spark, *([paths] if isinstance(paths, str) else paths))
    folder_path, archive_path = get_csv_paths(input_base, dataset)
    if filesystem.exists(spark, folder_path):
        return CsvFolder(spark, folder_path)
    return CsvArchive(spark.read.schema(LINE_SCHEMA).parquet(archive_path))


def is_first_line() -> Column:
    return expr("split_start = 0 AND position = 0")


def is_data_line() -> Column:
    """Check that a line is neither the first in its file nor blank. Requires the line position columns."""
    return ~is_first_line() & ~is_blank("raw_line")


def with_csv_fields(lines: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Add the fields of ``raw_line`` as string columns named by ``column_names``."""
    return with_column_evaluated_once(
        lines, "fields", split_fields("raw_line", column_names)
    ).select(*lines.columns, "fields.*")


def split_lines(text_df: DataFrame) -> DataFrame:
    """Select each ``raw_line`` of a text scan with its ``file_name`` and input split offset."""
    return text_df.select(
        decode_file_path("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("raw_line"),
    )


def with_line_numbers(lines: DataFrame, all_lines: DataFrame) -> DataFrame:
    """Convert the split positions of ``lines`` to ``line_no``, using the positions of ``all_lines`` from the same scan."""
    split_keys = ["file_name", "split_start"]
    split_sizes = all_lines.groupBy(*split_keys).agg(
        (F.max("position") + 1).alias("size")
    )
    line_offset = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("split_start")
    ) - col("size")
    with_offsets = skew_safe_join(
        lines,
        checkpointed(split_sizes.select(*split_keys, line_offset.alias("earlier"))),
        split_keys,
    )
    return with_offsets.select(
        "file_name",
        expr("earlier + position + 1 AS line_no"),
        *lines.drop(*LINE_POSITION_COLUMNS).columns,
    )


def _position_in_split() -> Column:
    """Compute each line's zero-based index within its input split.

    Text scans have no row index, and a task reads several splits in sequence. Only a hash of the split key is sent to Python.
    """

    @arrow_udf("bigint")
    def compute_positions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        current_split, next_position = None, 0
        for batch in batches:
            split_hashes = batch.to_numpy()
            position_ranges = []
            for run in np.split(
                split_hashes, np.flatnonzero(np.diff(split_hashes)) + 1
            ):
                start = next_position if run[0] == current_split else 0
                current_split = run[0]
                next_position = start + len(run)
                position_ranges.append(np.arange(start, next_position))
            yield pa.array(np.concatenate(position_ranges))

    # Mark the UDF nondeterministic so Catalyst cannot push filters below it and drop lines before they are counted.
    return compute_positions.asNondeterministic()(xxhash64("file_name", "split_start"))
