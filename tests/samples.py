"""Builders for small test datasets. All trips, names and malformed lines are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from cabledger.sources.csv_files import CsvArchive
from cabledger.sources.layouts import (
    CHARGES,
    COORD,
    DROPOFF,
    LATE_TRIP_SCHEMA,
    LOOKUP_SCHEMA,
    PICKUP,
    ZONE,
    Layout,
)

_LINE_SCHEMA = (
    StructType()
    .add("file_name", "string")
    .add("line_no", "long")
    .add("raw_line", "string")
)
TABLE_SCHEMAS = {
    "zone_trips": ZONE.schema,
    "coord_trips": COORD.schema,
    "late_zone_trips": LATE_TRIP_SCHEMA,
    "zone_lookup": LOOKUP_SCHEMA,
    "zone_csv_lines": _LINE_SCHEMA,
    "coord_csv_lines": _LINE_SCHEMA,
    "lookup_csv_lines": StructType(_LINE_SCHEMA.fields[1:]),
}


def trip(
    pickup: str | datetime | None = "2024-01-12 06:00:00", minutes: float = 10, **values
) -> dict:
    """Build a default trip with the columns of both layouts; ``values`` override individual columns."""
    start = datetime.fromisoformat(pickup) if isinstance(pickup, str) else pickup
    return {
        "vendorid": 1,
        PICKUP: start,
        DROPOFF: start and start + timedelta(minutes=minutes),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "pickup_latitude": 40.755,
        "pickup_longitude": -73.985,
        "dropoff_latitude": 40.775,
        "dropoff_longitude": -73.975,
        "payment_type": 1,
        "fare_amount": 10.0,
        "extra": 0.5,
        "mta_tax": 0.5,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 1.0,
        "total_amount": 14.0,
    } | values


def make_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType = ZONE.schema
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def csv_line(row: Mapping, layout: Layout = ZONE, **texts: str) -> str:
    """Format a trip as a CSV line; ``texts`` override individual fields verbatim."""
    fields = {
        name: "" if row[name] is None else str(row[name]) for name in layout.columns
    }
    return ",".join((fields | texts).values())


def make_line_rows(files: Mapping[str, Sequence[str | None]]) -> list[dict]:
    """Build CSV archive rows from ``files``; None marks a line that is missing from the archive."""
    return [
        {"file_name": name, "line_no": line_no, "raw_line": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
        if line is not None
    ]


def make_csv_archive(
    spark: SparkSession, files: Mapping[str, Sequence[str | None]]
) -> CsvArchive:
    return CsvArchive(make_df(spark, make_line_rows(files), _LINE_SCHEMA))


def write_csv_files(
    folder: Path, files: Mapping[str, Sequence[str]], line_end: str = "\n"
) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_bytes("".join(line + line_end for line in lines).encode())
    return str(folder)


def write_input_base(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table to ``folder`` as Parquet and return its path; omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_edge_case_tables(seed: int = 7, size: int = 900) -> dict[str, list[dict]]:
    """Generate tables of edge cases: ties, nulls, boundary values and skew (a third of the trips are identical)."""
    rng = random.Random(seed)
    zone_trips, coord_trips = (
        _generate_edge_case_trips(rng, layout.year, size) for layout in (ZONE, COORD)
    )
    revised_trips = rng.choices(zone_trips, k=size // 6) + _generate_edge_case_trips(
        rng, ZONE.year, size // 15
    )
    late_trips = [
        row
        | {"received_at": datetime(2025, 1, rng.randint(1, 3), 3)}
        | rng.choice(
            [
                {},
                {"tip_amount": None},
                {"tip_amount": 9.0},
                {"total_amount": 0.0},
                {"total_amount": -5.0},
            ]
        )
        for row in revised_trips * 2
    ]
    zone_names = [
        "Alder",
        "alder",
        "Alder ",
        "Élan",
        'Zed, "Old"',
        "\U0001f695",
        "￮",
        None,
    ]
    lookup_rows = [
        {
            "locationid": zone_id,
            "borough": rng.choice(["North", "South", "Unknown", None]),
            "zone": rng.choice(zone_names),
        }
        for zone_id in [None, None, -1, 1, 1, 1, 2, 2, 3, 4, 64, 65, 2**40]
    ]
    lookup_lines = [
        '"LocationID","Borough","Zone","service_zone"',
        '1,North,"Alder, ""Old""", Core ',
        " 2 ,South,,",
        '"003","",Élan,Outer,surplus',
        "0001,South,Again,Core",
        "-1",
        *[
            "+4,a,b,c",
            "4.0,a,b,c",
            "\t4,a,b,c",
            "٤,a,b,c",
            "9223372036854775808,a,b,c",
            ",,,",
        ],
        *["  ", "", "end of list"],
    ]
    return {
        "zone_trips": zone_trips,
        "coord_trips": coord_trips,
        "late_zone_trips": late_trips,
        "zone_lookup": lookup_rows,
        "zone_csv_lines": make_line_rows(generate_malformed_files(rng, ZONE)),
        "coord_csv_lines": make_line_rows(generate_malformed_files(rng, COORD)),
        "lookup_csv_lines": make_line_rows({"lookup.csv": lookup_lines}),
    }


def generate_malformed_files(
    rng: random.Random, layout: Layout
) -> dict[str, list[str | None]]:
    """Generate CSV file contents covering every kind of malformed line and header."""
    unparseable_values = [
        "N/A",
        "$4.50",
        '"4,50"',
        "NaN",
        "Inf",
        "12d",
        "5.",
        "-",
        "٣",
        f"{layout.year}-13-12 06:00:00",
    ]
    edge_case_values = [
        "1.5",
        "2147483648",
        "9" * 20,
        '""',
        '"a,""b"""',
        "007",
        f"{layout.year}-02-30 06:00:00",
    ]

    def make_fuzzed_line(row: Mapping) -> str:
        row = row | {
            column: row[column] and row[column].replace(microsecond=0)
            for column in (PICKUP, DROPOFF)
        }
        line = csv_line(row, layout)
        bad_field = {
            rng.choice(layout.columns): rng.choice(
                unparseable_values + edge_case_values
            )
        }
        quoted = ",".join(f'"{field}"' for field in line.split(","))
        truncated = line[: rng.randrange(len(line))]
        return rng.choice(
            [line] * 4
            + [csv_line(row, layout, **bad_field)] * 4
            + [quoted, truncated, line + ",", line * 3]
        )

    lines = [
        make_fuzzed_line(row)
        for row in _generate_edge_case_trips(rng, layout.year, 400)
    ]
    other_header = (COORD if layout == ZONE else ZONE).header
    return {
        "b.csv": [
            layout.header.upper(),
            *lines[:300],
            "",
            "   ",
            layout.header,
            ",".join([lines[0]] * 1500),
        ],
        "c d.csv": [layout.header, *lines[300:]],
        "header_only.csv": [layout.header],
        "other_layout.csv": [other_header, *lines[:5]],
        "late_header.csv": ["", layout.header, *lines[:5]],
        "a_headless.csv": [None, layout.header, *lines[:5]],
    }


def _generate_edge_case_trips(rng: random.Random, year: int, size: int) -> list[dict]:
    # Daylight saving time transitions in Chicago, when an hour is skipped or repeated.
    dst_transitions = {2015: [(3, 8), (11, 1)], 2024: [(3, 10), (11, 3)]}[year]
    hours = [
        *(
            datetime(year, month, day, hour)
            for month, day in dst_transitions
            for hour in (1, 2)
        ),
        *(
            datetime(year, month, day, hour)
            for month in (1, 12)
            for day in (5, 12, 14, 26)
            for hour in (5, 8, 11, 13)
        ),
        *(datetime(year, 2, 28, hour) for hour in (0, 6, 12, 16, 17, 21, 22, 23)),
        *[
            datetime(year - 1, 12, 31, 23),
            datetime(year, 1, 1),
            datetime(year + 1, 1, 1),
            datetime(1969, 12, 31, 23),
        ],
    ]

    def generate_trip() -> dict:
        sign = rng.choice([1] * 9 + [-1])
        amounts = {
            name: sign * rng.choice([0.0, 0.5, 1.005, 2.675, 10.0, 10.0, 12.5])
            for name in CHARGES
        }
        offset = timedelta(
            seconds=rng.choice([0, 0.5, 899.999, 900, 3599.75, rng.randrange(3600)])
        )
        row = trip(
            rng.choice(hours) + offset,
            rng.choice([-5, 0, 0.005, 1, 10, 10, 20, 25, 45, 180, 20000]),
            vendorid=rng.choice([1, 2, 6]),
            passenger_count=rng.randrange(4),
            trip_distance=rng.choice(
                [-1.0, 0.0, 0.5, 1.0, 2.0, 2.0, 4.0, 7.999999999999999, 100.0, 999.99]
            ),
            ratecodeid=rng.choice([0, 1, 1, 2, 99]),
            store_and_fwd_flag=rng.choice(["N", "n", "Y", "N ", "?"]),
            pulocationid=rng.choice([-1, 1, 1, 2, 3, 65, 999, 2**40]),
            dolocationid=rng.choice([1, 2, 2, 4, 64, 998]),
            pickup_latitude=rng.choice(
                [40.5, 40.75, 40.755, 40.76, 40.77, 40.95, 40.951, 0.0]
            ),
            pickup_longitude=rng.choice(
                [-74.25, -73.985, -73.985, -73.98, -73.97, -73.7]
            ),
            dropoff_latitude=rng.choice([40.755, 40.756, 40.775, 40.775, 40.8, 300.0]),
            dropoff_longitude=rng.choice([-73.985, -73.975]),
            payment_type=rng.randrange(3),
            total_amount=rng.choice(
                [round(sum(amounts.values()), 2)] * 4 + [0.0, sign * 14.0, 3000.0]
            ),
            **amounts,
        )
        return {
            name: None if rng.random() < 0.03 else value for name, value in row.items()
        }

    rows = [generate_trip() for _ in range(size * 6 // 10)]
    refunds = [
        row | {"total_amount": -row["total_amount"]}
        for row in rows[: size // 15]
        if row["total_amount"]
    ]
    return rows + refunds + [trip(datetime(year, 1, 12, 12), 30)] * (size // 3)
