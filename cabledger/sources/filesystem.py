"""File system operations that the DataFrame API lacks, for any Hadoop-compatible path."""

from __future__ import annotations

from collections.abc import Collection

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.isFile(hadoop_path)


def list_partition_values(
    spark: SparkSession, path: str, **levels: Collection[int] | None
) -> list[tuple[int, ...]]:
    """List the integer values of ``<level>=<n>/<level>=<m>...`` entries under ``path``; None matches any value."""
    level_globs = {
        level: "*" if values is None else f"{{{','.join(map(str, values))}}}"
        for level, values in levels.items()
    }
    filesystem, pattern = _resolve_hadoop_path(
        spark, "/".join([path, *map("=".join, level_globs.items())])
    )
    matches = (
        entry.getPath().toString().split("/")[-len(levels) :]
        for entry in filesystem.globStatus(pattern) or ()
    )
    return sorted(
        tuple(int(segment.partition("=")[2]) for segment in segments)
        for segments in matches
    )


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in the fully qualified ``path``, counted from the file system root."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).depth()


def touch(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.create(hadoop_path).close()


def make_folder(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if not filesystem.mkdirs(hadoop_path):
        raise OSError(f"could not make the folder {path}")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Only use this on directories the caller created in the current run."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.delete(hadoop_path, True)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
