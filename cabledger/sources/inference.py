"""Schema inference for CSV files without a declared schema.

Spark's built-in inference takes column names from whichever file it reads first, drops any line equal to
that header, and infers more types than the trip tables use. This implementation is independent of file order.
"""

from __future__ import annotations

from enum import IntFlag, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_and,
    col,
    isnotnull,
    octet_length,
    posexplode,
    when,
)

from cabledger.functions.csv_text import (
    INTEGER_TEXT,
    field_count,
    read_as,
    split_fields,
)
from cabledger.sources.csv_files import CsvFiles
from cabledger.sources.tables import create_small_df


class _CandidateTypes(IntFlag):
    """Bit flags for the SQL types a string can be parsed as, ordered narrowest first."""

    INT = auto()
    BIGINT = auto()
    DOUBLE = auto()
    TIMESTAMP_NTZ = auto()


def infer_types(files: CsvFiles) -> dict[str, str]:
    """Map each column in the first file's header to its narrowest lossless type.

    Every value in every file is checked. Each task aggregates its values into one bitmask per column.
    """
    names = _read_column_names(files)
    if not names:
        return {}
    placeholders = _make_placeholder_names(len(names))
    values_df = files.fields(placeholders).select(
        posexplode(array(*placeholders)).alias("position", "text")
    )
    masks_df = (
        values_df.filter("text IS NOT NULL")
        .groupBy("position")
        .agg(bit_and(_candidate_type_mask("text")))
    )
    mask_by_position = dict(masks_df.collect())
    return {
        name: _get_narrowest_type(mask_by_position.get(position, 0))
        for position, name in enumerate(names)
    }


def read_inferred(files: CsvFiles) -> DataFrame:
    """Read all data rows with the inferred schema. The result has no columns if no file has a header."""
    types = infer_types(files)
    if not types:
        return files.placed_lines().select()
    placeholders = _make_placeholder_names(len(types))
    return (
        files.fields(placeholders)
        .select(*map(read_as, placeholders, types.values()))
        .toDF(*types)
    )


def _make_placeholder_names(count: int) -> list[str]:
    """Return safe column names to use until the columns are cast, since headers may contain arbitrary text."""
    return [f"_c{position}" for position in range(count)]


def _read_column_names(files: CsvFiles) -> list[str]:
    """Return the lowercased header names. As in Spark's reader, empty and duplicate names get a position suffix."""
    headers_df = files.first_lines.filter("raw_line IS NOT NULL")
    first_row = (
        headers_df.orderBy("file_name")
        .select("raw_line", field_count("raw_line").alias("width"))
        .first()
    )
    if first_row is None:
        return []
    line_df = create_small_df(
        headers_df.sparkSession, [(first_row.raw_line,)], "raw_line string"
    )
    [header] = line_df.select(
        split_fields("raw_line", _make_placeholder_names(first_row.width))
    ).first()
    names = [
        (name or placeholder).lower() for placeholder, name in header.asDict().items()
    ]
    return [
        name if names.count(name) == 1 else f"{name}{position}"
        for position, name in enumerate(names)
    ]


def _candidate_type_mask(col_name: str) -> Column:
    """Return each value's ``_CandidateTypes`` bitmask. Failed casts are slow, so patterns are checked first."""

    def flag_if_castable(candidate: _CandidateTypes) -> Column:
        return (
            isnotnull(read_as(col_name, candidate.name.lower())).cast("int")
            * candidate.value
        )

    numeric_types = (
        _CandidateTypes.INT | _CandidateTypes.BIGINT | _CandidateTypes.DOUBLE
    )
    cannot_overflow = octet_length(col_name) < 10
    integer_mask = when(cannot_overflow, numeric_types.value).otherwise(
        sum(map(flag_if_castable, numeric_types))
    )
    return (
        when(
            col(col_name).contains(":"), flag_if_castable(_CandidateTypes.TIMESTAMP_NTZ)
        )
        .when(
            ~col(col_name).contains(".") & col(col_name).rlike(INTEGER_TEXT),
            integer_mask,
        )
        .otherwise(flag_if_castable(_CandidateTypes.DOUBLE))
    )


def _get_narrowest_type(mask: int) -> str:
    return next(
        (candidate.name.lower() for candidate in _CandidateTypes(mask)), "string"
    )
