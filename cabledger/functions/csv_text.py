"""Split CSV lines into fields and parse the fields into typed values.

Fields are comma-delimited. A double-quoted field may contain commas and quotes escaped by
doubling. Multiline records are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    from_csv,
    octet_length,
    regexp_extract,
    regexp_replace,
    size,
    split,
    when,
)

CSV_OPTIONS = {"escape": '"'}

INTEGER_TEXT = r"^-?\d++\z"
TIME_TEXT = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?\z"

_QUOTED_FIELD = r'(?<=^|,)"(?:[^"]++|"")*+"(?=,|\z)'
# Spark's CSV parser fails the job on lines with over 20,480 fields. Lines up to this size stay below that limit.
_MAX_SHORT_LINE_BYTES = 20_000


def is_blank(line_col: str) -> Column:
    return expr(f"trim({line_col}) = ''")


def is_header(line_col: str, header: str) -> Column:
    """Return whether ``line_col`` equals ``header``, ignoring case."""
    return col(line_col).rlike(rf"(?i)^{re.escape(header)}\z")


def split_fields(line_col: str, field_names: Sequence[str]) -> Column:
    """Parse ``line_col`` into a struct of strings. Missing and empty fields are null; extra fields are ignored.

    Long lines are truncated after the last expected field, so extra fields cannot exceed the parser's column limit.
    """
    truncated = regexp_extract(
        line_col, rf"(?s)^(?:(?>{_QUOTED_FIELD}|[^,]*+),){{{len(field_names)}}}|^.*", 0
    )
    safe_line = when(
        octet_length(line_col) > _MAX_SHORT_LINE_BYTES, truncated
    ).otherwise(col(line_col))
    return from_csv(
        safe_line, ", ".join(f"{name} string" for name in field_names), CSV_OPTIONS
    )


def field_count(line_col: str) -> Column:
    """Count the fields in ``line_col`` as the number of unquoted commas plus one."""
    unquoted = when(
        col(line_col).contains('"'), regexp_replace(line_col, _QUOTED_FIELD, "")
    ).otherwise(col(line_col))
    return size(split(unquoted, ","))


def read_as(text: str, data_type: str) -> Column:
    """Parse the column ``text`` as ``data_type``, returning null for malformed values."""
    strict_parser = {"double": _parse_double, "timestamp_ntz": _parse_timestamp}.get(
        data_type
    )
    return (
        strict_parser(text)
        if strict_parser
        else expr(f"try_cast({text} AS {data_type})")
    )


def _parse_timestamp(text: str) -> Column:
    """Parse a full timestamp. A plain cast would also accept "2024-01" from a truncated line."""
    return expr(
        f"if({text} RLIKE r'{TIME_TEXT}', try_cast({text} AS TIMESTAMP_NTZ), NULL)"
    )


def _parse_double(text: str) -> Column:
    """Parse a finite double. A plain cast accepts "NaN", "12d", "5." and "0x1p3", and overflows "1e999" to infinity.

    Most fields are doubles, so these checks avoid the cost of a regular expression.
    """
    ends_in_digit = f"contains('0123456789', substr({text}, -1))"
    is_hexadecimal = f"contains({text}, 'x') OR contains({text}, 'X')"
    # x % inf is x for finite values and NaN for infinite ones.
    finite_value = f"nanvl(try_cast({text} AS DOUBLE) % double('inf'), NULL)"
    return expr(f"if({ends_in_digit} AND NOT ({is_hexadecimal}), {finite_value}, NULL)")
