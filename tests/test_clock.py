"""Date parts and durations match Python's when the session time zone observes daylight saving time."""

import random
from datetime import datetime, timedelta

import pytest

from cabledger.functions import clock
from cabledger.settings import WINDOW_CYCLE, TripWindow
from cabledger.sources.tables import create_small_df
from tests.compare import collect_sorted

EDGE_CASE_TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 2, 29, 23, 59, 59, 999999),
    datetime(1970, 1, 1),
    datetime(1970, 1, 1, 0, 0, 0, 1),
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(1969, 12, 31, 22, 59, 59, 1),
    datetime(1582, 10, 10, 12),
    datetime.min,
    datetime.max,
]


def test_date_parts_match_python_datetime(spark):
    rng = random.Random(1)
    timestamps = EDGE_CASE_TIMESTAMPS + [
        datetime(1900, 1, 1) + timedelta(days=rng.uniform(0, 73_000))
        for _ in range(300)
    ]
    df = create_small_df(
        spark, [(t,) for t in timestamps], "t timestamp_ntz"
    ).withColumn("d", clock.date_of("t"))
    date_parts_df = df.select(
        clock.from_epoch_seconds(clock.epoch_seconds("t")),
        "d",
        clock.hour_of("t"),
        clock.day_of_month("t"),
        clock.month_start("t"),
        clock.weekday_name("d"),
        clock.weekend_flag("d"),
    )
    assert [tuple(row.values()) for row in date_parts_df.toArrow().to_pylist()] == [
        (
            t.replace(microsecond=0),
            t.date(),
            t.hour,
            t.day,
            t.date().replace(day=1),
            t.ctime()[:3],
            t.weekday() // 5,
        )
        for t in timestamps
    ]


def test_null_timestamp_has_null_date_parts(spark):
    df = (
        create_small_df(spark, [(None,)], "t timestamp_ntz")
        .repartition(1)
        .withColumn("d", clock.date_of("t"))
    )
    assert collect_sorted(
        df.select("d", clock.hour_of("t"), clock.weekday_name("d"))
    ) == [(None, None, None)]


@pytest.mark.parametrize(
    ("start", "end", "seconds"),
    [
        ("2024-01-01 10:00:00.9", "2024-01-01 10:00:01.1", 1),
        ("2024-01-01 10:00:00.1", "2024-01-01 10:00:00.9", 0),
        ("2024-03-10 01:30:00", "2024-03-10 03:30:00", 7200),
        ("1969-12-31 23:59:59.5", "1970-01-01 00:00:00.5", 1),
        ("2024-01-01 10:00:00", "2024-01-01 09:59:00", -60),
    ],
)
def test_duration_truncates_both_timestamps_to_seconds(spark, start, end, seconds):
    df = create_small_df(
        spark,
        [tuple(map(datetime.fromisoformat, (start, end)))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert collect_sorted(df.select(clock.seconds_between("a", "b"))) == [(seconds,)]


def test_time_bands_cover_the_day(spark):
    bands = [
        band
        for _, band in collect_sorted(
            spark.range(24).select("id", clock.time_band("id"))
        )
    ]
    assert (
        bands
        == ["Night"] * 6
        + ["Morning"] * 6
        + ["Afternoon"] * 5
        + ["Evening"] * 5
        + ["Late"] * 2
    )


@pytest.mark.parametrize(
    ("number", "window"),
    [
        (245, TripWindow((5, 6, 7, 8), (12, 13, 14), 13)),
        (22, TripWindow((22, 23, 0, 1), (23, 24, 25), 10)),
        (25, TripWindow((1, 2, 3, 4), (26, 27, 28), 13)),
    ],
)
def test_trip_window_from_number(number, window):
    assert TripWindow.from_number(number) == window


def test_each_window_occurs_once_per_cycle():
    spans = [
        (window.hours, window.days)
        for window in map(TripWindow.from_number, range(2 * WINDOW_CYCLE))
    ]
    assert len(set(spans)) == len(set(spans[:WINDOW_CYCLE])) == WINDOW_CYCLE
