"""Locations for intermediate results and job outputs, always on storage shared by all executors."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_SHARED_FOLDER_LOCK = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``.

    Without that setting a local session gets a temporary folder. A cluster gets an error, since
    one machine's disk is invisible to the others.
    """
    context = spark.sparkContext
    with _SHARED_FOLDER_LOCK:
        if context.getCheckpointDir() is None:
            configured_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not configured_dir and not re.fullmatch(
                r"local(\[.*\])?", context.master
            ):
                raise ValueError(
                    "set spark.checkpoint.dir to a folder that all executors can reach"
                )
            context.setCheckpointDir(configured_dir or _create_temp_folder())
    return context.getCheckpointDir()


def _create_temp_folder() -> str:
    """Create a local temporary directory that is deleted on process exit."""
    temp_dir = tempfile.mkdtemp(prefix="cabledger-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def reused(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost cache blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@dataclass(frozen=True)
class Outputs:
    """Output directories under a base path. Jobs overwrite these directories, never the base itself."""

    base: str

    @classmethod
    def under(cls, spark: SparkSession, output_base: str | None) -> Outputs:
        """Return paths rooted at ``output_base``, or at a unique checkpoint subdirectory if it is None."""
        return cls(
            output_base or f"{get_shared_folder(spark)}/outputs-{uuid.uuid4().hex}"
        )

    @property
    def tables(self) -> str:
        """The root directory for tables, which other jobs can use as their input base."""
        return self._path("tables")

    def table(self, name: str) -> str:
        return self._path("tables", f"{name}.parquet")

    def revisable(self, name: str) -> str:
        """Return the path of a ``RevisableTable``, stored separately because it is not a plain Parquet table."""
        return self._path("revisable", name)

    def screened(self, name: str) -> str:
        """Return the path for the accepted and quarantined partitions written by ``write_with_quarantine``."""
        return self._path("screened", name)

    def report(self, *names: str) -> str:
        return self._path("reports", *names)

    def export(self, name: str) -> str:
        return self._path("exports", name)

    def quarantine(self, name: str) -> str:
        return self._path("quarantine", name)

    def metrics(self, *names: str) -> str:
        return self._path("metrics", *names)

    def progress(self, stream_name: str) -> str:
        """Return the checkpoint location of a stream."""
        return self._path("progress", stream_name)

    def _path(self, *names: str) -> str:
        for name in names:
            if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", name):
                raise ValueError(f"{name!r} is not a plain folder name")
        return "/".join((self.base.rstrip("/"), *names))
