"""A crash-safe, versioned Parquet table that can be updated from queries over its own data."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from cabledger.session import tune_for_many_folders, settings_applied
from cabledger.sources import filesystem
from cabledger.sources.tables import create_small_df

_REVISION_LOG_DIR = "_revisions"
# Spark sorts a task's rows by the partition columns unless it can keep a writer open for each output partition.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


class RevisableTable:
    """A single-writer table stored as ``part=<p>/revision=<n>``, where ``part`` computes a row's partition number.

    Overwriting a directory deletes the old files before the new ones are in place, so updates are
    copy-on-write: a revision holds new copies of the partitions it changes and becomes visible only once
    marked complete. Readers use the latest complete revision of each partition. Interrupted revisions
    are ignored and their numbers are never reused. If ``part`` is omitted, all rows go to partition 0.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        part: Column | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.part = lit(0) if part is None else part
        self._written: dict[int, list[int]] = defaultdict(list)

    def exists(self) -> bool:
        """Return whether the table has at least one complete revision."""
        return bool(self._marked("complete"))

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df``, replacing any existing contents."""
        self.revise(df, parts=None)

    def revise(self, df: DataFrame, parts: Collection[int] | None) -> None:
        """Replace the partitions in ``parts``, or all partitions if None, with ``df``."""
        self.store(self.with_part(df).hint("rebalance", "part"), parts)

    def store(
        self,
        partitioned_df: DataFrame,
        parts: Collection[int] | None,
        subfolders: Sequence[str] = (),
        sort: bool = True,
    ) -> None:
        """Like ``revise``, for data the caller has already passed through ``with_part`` and repartitioned.

        ``subfolders`` lists additional partition columns. With ``sort=False``, a task that writes to only
        a few directories writes its rows in input order without buffering them for a sort.
        """
        revision = max(self._marked("begun"), default=-1) + 1
        partition_cols = ["part", "revision", *subfolders]
        self._mark(revision, "begun")
        versioned_df = partitioned_df.withColumn("revision", lit(revision))
        output_df = (
            versioned_df.sortWithinPartitions(*partition_cols) if sort else versioned_df
        )
        with tune_for_many_folders(self.spark), settings_applied(
            self.spark, {} if sort else _UNSORTED_WRITE_CONF
        ):
            output_df.write.mode("append").partitionBy(partition_cols).parquet(
                self.path
            )
        revisions_by_part = self._stored(parts)
        # A partition that is now empty still needs a directory to supersede its older revisions.
        for part in (
            part
            for part, revisions in revisions_by_part.items()
            if revision not in revisions
        ):
            filesystem.make_folder(self.spark, self._folder(part, revision))
        self._mark(revision, "complete")
        for part in revisions_by_part:
            self._written[part].append(revision)

    def read(self, parts: Collection[int] | None = None) -> DataFrame:
        """Read the current rows of the partitions in ``parts``, or of all partitions if None."""
        folders = self.folders(parts)
        if not folders:
            return create_small_df(self.spark, [], self.schema.toNullable())
        with tune_for_many_folders(self.spark):
            return self.spark.read.schema(self.schema).parquet(
                *folders, recursiveFileLookup=True
            )

    def folders(self, parts: Collection[int] | None = None) -> list[str]:
        """Return the directory of each partition's current revision."""
        return [
            self._folder(part, revision)
            for part, revision in self._current(self._stored(parts)).items()
        ]

    def with_part(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.fieldNames(), self.part.alias("part"))

    def parts_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition numbers of the rows in ``df``."""
        return {part for (part,) in df.select(self.part).distinct().collect()}

    def remove_superseded(self, spare: int = 0) -> None:
        """Delete revisions this instance wrote and later replaced, retaining the latest ``spare`` of them per partition.

        Revisions from earlier runs are never deleted, since they may have active readers; ``superseded`` lists them.
        """
        for part, revisions in self._written.items():
            while len(revisions) > 1 + spare:
                filesystem.remove_folder(
                    self.spark, self._folder(part, revisions.pop(0))
                )

    def superseded(self) -> list[str]:
        """List the directories of superseded revisions, which can be deleted once active readers finish."""
        revisions_by_part = self._stored(None)
        current = self._current(revisions_by_part)
        return [
            self._folder(part, rev)
            for part in current
            for rev in revisions_by_part[part]
            if rev < current[part]
        ]

    def _stored(self, parts: Collection[int] | None) -> dict[int, list[int]]:
        """Map each partition to its stored revisions, including incomplete ones."""
        revisions_by_part = defaultdict(list)
        for part, revision in filesystem.list_partition_values(
            self.spark, self.path, part=parts, revision=None
        ):
            revisions_by_part[part].append(revision)
        return revisions_by_part

    def _current(self, revisions_by_part: Mapping[int, list[int]]) -> dict[int, int]:
        """Return the latest complete revision of each partition that has one."""
        committed = self._marked("complete")
        return {
            part: max(complete)
            for part, revisions in revisions_by_part.items()
            if (complete := committed & set(revisions))
        }

    def _folder(self, part: int, revision: int) -> str:
        return f"{self.path}/part={part}/revision={revision}"

    def _mark(self, revision: int, state: str) -> None:
        filesystem.touch(
            self.spark, f"{self.path}/{_REVISION_LOG_DIR}/{state}={revision}"
        )

    def _marked(self, state: str) -> set[int]:
        return {
            revision
            for (revision,) in filesystem.list_partition_values(
                self.spark, f"{self.path}/{_REVISION_LOG_DIR}", **{state: None}
            )
        }
