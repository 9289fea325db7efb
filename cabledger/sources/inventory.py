"""File listings, storage statistics and fingerprints for data directories."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, regexp_extract, xxhash64, zeroifnull

from cabledger.functions.paths import decode_file_path
from cabledger.operators.frames import union_by_name
from cabledger.sources import filesystem
from cabledger.sources.tables import create_small_df

_INVENTORY_SCHEMA = (
    "subfolder string, row_count bigint, file_count bigint, total_bytes bigint"
)

logger = logging.getLogger(__name__)


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List the data files at or under ``paths`` without opening them. Marker and checksum files are excluded."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return files_df.select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )


def build_folder_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Count Parquet rows, data files and bytes per directory under ``path``; "" denotes ``path`` itself.

    Row counts come from the Parquet footers. A missing directory logs a warning and returns an empty DataFrame.
    """
    if not filesystem.exists(spark, path):
        logger.warning("the folder %s does not exist", path)
        return create_small_df(spark, [], _INVENTORY_SCHEMA)
    reader = spark.read.schema("_unread int").options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    row_counts_df = (
        reader.parquet(path)
        .groupBy("_metadata.file_path")
        .agg(count("*").alias("file_rows"))
    )
    subfolder_pattern = (
        rf"^[^:]+:(?://[^/]*)?(?:/[^/]+){{{filesystem.depth(spark, path)}}}/(.*)/[^/]*$"
    )
    return (
        union_by_name([list_files(spark, [path]), row_counts_df])
        .groupBy(
            regexp_extract(decode_file_path("file_path"), subfolder_pattern, 1).alias(
                "subfolder"
            )
        )
        .agg(
            zeroifnull(F.sum("file_rows")).alias("row_count"),
            count("file_size").alias("file_count"),
            F.sum("file_size").alias("total_bytes"),
        )
    )


def compute_fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a fingerprint that changes when a file at or under ``paths`` is added, removed or rewritten."""
    existing_paths = [path for path in paths if filesystem.exists(spark, path)]
    if not existing_paths:
        return "0:None"
    file_count, digest = (
        list_files(spark, existing_paths)
        .agg(count("*"), bit_xor(xxhash64("*")))
        .first()
    )
    return f"{file_count}:{digest}"
