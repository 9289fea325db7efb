"""Helpers for creating and configuring a Spark session and running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# These settings do not affect results. Sizing, such as memory and shuffle partitions, is left to the cluster.
SESSION_SETTINGS = {
    # Clean up checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A task that writes to a few partition directories can keep a writer open for each and skip the sort.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Reuse compiled code for stages that differ only in codegen stage ID, as in the iterative jobs.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_or_create_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured with ``SESSION_SETTINGS`` and any overrides in ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def settings_applied(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` within a ``with`` block. Streaming queries started in the block retain them after it exits."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def tune_for_many_folders(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune Spark for reading or writing hundreds of directories, each with a fixed overhead.

    By default, Spark launches one listing task per directory and coalesces small partitions into one write task.
    """
    return settings_applied(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                spark.sparkContext.defaultParallelism
            ),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent ``actions`` concurrently to use cores that would otherwise be idle.

    Returns their results in order. If one fails, the others still finish before its error is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
