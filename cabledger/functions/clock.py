"""Date parts and durations for wall-clock (``timestamp_ntz``) timestamps.

All values are derived from epoch seconds with integer arithmetic. Unlike ``date_trunc`` and
``timestampdiff``, this is independent of the session time zone. It is also several times
faster than ``hour`` and ``to_date``, which allocate date objects for every row.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import dayofmonth, dayofyear, expr, trunc, weekday, when

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

# Maps each time-of-day band to its last hour (inclusive); later hours fall into LATE_BAND.
TIME_BANDS = {"Night": 5, "Morning": 11, "Afternoon": 16, "Evening": 21}
LATE_BAND = "Late"


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return ``value`` as a ``timestamp_ntz`` literal."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def epoch_seconds(ts_col: str) -> Column:
    """Convert ``ts_col`` to whole seconds since the Unix epoch."""
    return expr(_epoch_seconds_sql(ts_col))


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to ``timestamp_ntz``; the inverse of ``epoch_seconds``."""
    return timestamp_ntz_literal(date(1970, 1, 1)) + seconds * expr("INTERVAL 1 SECOND")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return ``end_col`` minus ``start_col``, flooring each to whole seconds first."""
    return expr(f"{_epoch_seconds_sql(end_col)} - {_epoch_seconds_sql(start_col)}")


def hour_of(ts_col: str) -> Column:
    return expr(
        f"int(pmod({_epoch_seconds_sql(ts_col)}, {SECONDS_PER_DAY}) DIV {SECONDS_PER_HOUR})"
    )


def date_of(ts_col: str) -> Column:
    return expr(
        f"date_from_unix_date(int(floor({_epoch_seconds_sql(ts_col)} / {SECONDS_PER_DAY})))"
    )


def day_of_month(ts_col: str) -> Column:
    return dayofmonth(date_of(ts_col))


def month_start(ts_col: str) -> Column:
    return trunc(date_of(ts_col), "month")


def in_year(ts_col: str, year: int) -> Column:
    """Return whether ``ts_col`` is in ``year``, using a range that allows predicate pushdown, unlike ``year()``."""
    return expr(
        f"{ts_col} >= TIMESTAMP_NTZ '{year:04d}-01-01' AND {ts_col} < TIMESTAMP_NTZ '{year + 1:04d}-01-01'"
    )


def day_of_year(ts_col: str, year: int) -> Column:
    """Return the 1-based day of the year, or 0 if ``ts_col`` is null or outside ``year``."""
    return when(in_year(ts_col, year), dayofyear(date_of(ts_col))).otherwise(0)


def weekday_name(date_col: str) -> Column:
    """Return the abbreviated English weekday name for ``date_col``."""
    return expr(f"elt(weekday({date_col}) + 1, {', '.join(map(repr, WEEKDAYS))})")


def weekend_flag(date_col: Column | str) -> Column:
    """Return 1 if ``date_col`` is a Saturday or Sunday, else 0."""
    return (weekday(date_col) >= WEEKDAYS.index("Sat")).cast("int")


def time_band(hour_col: str) -> Column:
    """Map ``hour_col`` to the name of its time-of-day band."""
    cases = " ".join(
        f"WHEN {hour_col} <= {last_hour} THEN '{band}'"
        for band, last_hour in TIME_BANDS.items()
    )
    return expr(f"CASE {cases} ELSE '{LATE_BAND}' END")


def _epoch_seconds_sql(ts_col: str) -> str:
    """Build SQL for floored epoch seconds; ``unix_timestamp`` alone rounds pre-1970 fractional seconds up."""
    seconds = f"unix_timestamp({ts_col})"
    is_rounded_up = f"{seconds} <= 0 AND second({ts_col}) != pmod({seconds}, 60)"
    return f"({seconds} - int({is_rounded_up}))"
