"""Column expressions for file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, replace, url_decode, when


def decode_file_path(uri_col: str) -> Column:
    """Decode a percent-encoded file URI reported by Spark."""
    uri = col(uri_col)
    # Plus signs in paths are literal, so escape them to stop ``url_decode`` from turning them into spaces.
    return when(
        uri.contains("%"), url_decode(replace(uri, lit("+"), lit("%2B")))
    ).otherwise(uri)
