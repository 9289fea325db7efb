"""Tests for CSV parsing, folder and archive sources, and schema inference. All malformed lines are synthetic."""

import csv
import gzip
import io
import random
from datetime import datetime

import pytest
from pyspark.sql.functions import substring_index

from cabledger.functions.csv_text import field_count, read_as, split_fields
from cabledger.plans.loading.screening import audit_files
from cabledger.sources.csv_files import CsvArchive, CsvFolder, open_csv
from cabledger.sources.csv_trips import read_trips_csv, write_trips_csv
from cabledger.sources.inference import infer_types, read_inferred
from cabledger.sources.layouts import COORD, LAYOUTS, ZONE
from cabledger.sources.tables import create_small_df
from tests.compare import assert_same_rows, collect_sorted
from tests.samples import (
    make_csv_archive,
    csv_line,
    make_df,
    generate_malformed_files,
    trip,
    write_csv_files,
    write_input_base,
)

PARSING_CASES = {
    "int": (
        {"7": 7, "-007": -7, "2147483647": 2**31 - 1},
        ["2147483648", "1.5", "1.0", "1e3", "-", "N/A", "٣"],
    ),
    "bigint": (
        {"2147483648": 2**31, "-9223372036854775808": -(2**63)},
        ["9223372036854775808", "4L"],
    ),
    "double": (
        {"4.50": 4.5, "-3": -3.0, ".5": 0.5, "1.0E7": 1e7},
        [
            "$4.50",
            "4,50",
            "NaN",
            "Infinity",
            "12d",
            "5.",
            "0x1p3",
            "1.2.3",
            "1e999",
            "-" + "9" * 400,
        ],
    ),
    "timestamp_ntz": (
        {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)},
        [
            "2024",
            "2024-01-12",
            "2024-01-12 06:1",
            "2024-13-01 00:00:00",
            "2023-02-29 00:00:00",
            "2024-01-01 24:00:00",
        ],
    ),
}


def with_file_basename(df):
    return df.withColumn("file_name", substring_index("file_name", "/", -1))


def get_local_bytes_read(spark):
    return (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
        .get("file")
        .getLong("bytesRead")
    )


@pytest.mark.parametrize("data_type", PARSING_CASES)
def test_unparseable_text_becomes_null(spark, data_type):
    valid, invalid = PARSING_CASES[data_type]
    text_df = create_small_df(
        spark, [(text,) for text in [*valid, *invalid]], "text string"
    )
    assert dict(
        text_df.select("text", read_as("text", data_type)).collect()
    ) == valid | dict.fromkeys(invalid)


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_split_fields_parses_python_csv_writer_output(spark, quoting):
    rng = random.Random(4)
    records = [
        [
            "x",
            *(
                "".join(rng.choices('a,"\\ #é', k=rng.randrange(4)))
                for _ in range(rng.randrange(6))
            ),
        ]
        for _ in range(500)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    lines_df = create_small_df(
        spark, [(line,) for line in buffer.getvalue().splitlines()], "line string"
    )
    actual = lines_df.select(
        field_count("line"), split_fields("line", ["a", "b", "c", "d"])
    ).collect()
    assert actual == [
        (len(record), tuple(field or None for field in (record + [""] * 4)[:4]))
        for record in records
    ]


@pytest.mark.parametrize("layout", LAYOUTS, ids=lambda layout: layout.name)
def test_folder_and_archive_return_same_results(spark, tmp_path, configure, layout):
    files = {
        name: lines
        for name, lines in generate_malformed_files(random.Random(5), layout).items()
        if None not in lines
    }
    configure("spark.sql.files.maxPartitionBytes", "20000")
    folder = CsvFolder(spark, write_csv_files(tmp_path, files, "\r\n"))
    archive = make_csv_archive(spark, files)
    trips_df, skipped_df = read_trips_csv(folder, layout)
    assert_same_rows(trips_df, read_trips_csv(archive, layout).trips)
    assert collect_sorted(with_file_basename(skipped_df)) == [
        ("late_header.csv",),
        ("other_layout.csv",),
    ]
    assert_same_rows(
        with_file_basename(audit_files(folder, layout)), audit_files(archive, layout)
    )
    assert infer_types(folder) == infer_types(archive)


def test_folder_and_archive_skip_only_first_line_and_blank_lines(spark, tmp_path):
    trip_files = {"a.csv": [ZONE.header, "\t", "\x01", "  ", ZONE.header]}
    schemaless_files = {"a": ["n", "1"], "b": ["", "x", "2"]}
    for source in (
        CsvFolder(spark, write_csv_files(tmp_path / "declared", trip_files)),
        make_csv_archive(spark, trip_files),
    ):
        assert (
            collect_sorted(read_trips_csv(source, ZONE).trips, "vendorid")
            == [(None,)] * 3
        )
    for source in (
        CsvFolder(spark, write_csv_files(tmp_path / "undeclared", schemaless_files)),
        make_csv_archive(spark, schemaless_files),
    ):
        assert collect_sorted(read_inferred(source)) == [("1",), ("2",), ("x",)]


def test_ignores_any_number_of_extra_fields(spark):
    comma_trip = trip(store_and_fwd_flag="," * 30_000)
    lines = [
        csv_line(trip()) + ",x" * 1_100_000,
        csv_line(comma_trip, store_and_fwd_flag=f'"{"," * 30_000}"'),
    ]
    trips_df = read_trips_csv(
        make_csv_archive(
            spark, {"a.csv": [ZONE.header, *lines, lines[1] + "," * 30_000]}
        ),
        ZONE,
    ).trips
    assert_same_rows(trips_df, make_df(spark, [trip(), comma_trip, comma_trip]))


def test_explicit_schema_scans_folder_once_and_inference_scans_twice(spark, tmp_path):
    folder = write_csv_files(
        tmp_path,
        {"a.csv": [ZONE.header, *[csv_line(trip()) + "," + "x" * 900] * 40_000]},
    )

    def count_scans(reader):
        bytes_before = get_local_bytes_read(spark)
        reader(CsvFolder(spark, folder)).write.format("noop").mode("overwrite").save()
        return round(
            (get_local_bytes_read(spark) - bytes_before)
            / (tmp_path / "a.csv").stat().st_size
        )

    assert (
        count_scans(lambda source: read_trips_csv(source, ZONE).trips),
        count_scans(read_inferred),
    ) == (1, 2)


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, configure):
    files = {
        "long.csv": ["" if i % 50 == 7 else f"line {i}" for i in range(1000)],
        "short.csv": ["one"],
    }
    configure("spark.sql.files.maxPartitionBytes", "700")
    lines_df = CsvFolder(spark, write_csv_files(tmp_path, files)).numbered_lines()
    assert_same_rows(with_file_basename(lines_df), make_csv_archive(spark, files).lines)


def test_reads_compressed_files_in_subfolders(spark, tmp_path):
    (tmp_path / "january").mkdir()
    (tmp_path / "january" / "a.csv.gz").write_bytes(
        gzip.compress(f"{ZONE.header}\n{csv_line(trip())}\n".encode())
    )
    assert_same_rows(
        read_trips_csv(CsvFolder(spark, str(tmp_path)), ZONE).trips,
        make_df(spark, [trip()]),
    )


@pytest.mark.parametrize("misfits", [1, 300])
def test_skips_and_reports_all_files_with_mismatched_headers(spark, caplog, misfits):
    files = {
        f"{i}.csv": [COORD.header, csv_line(trip(), COORD)] for i in range(misfits)
    }
    trips_df, skipped_df = read_trips_csv(
        make_csv_archive(spark, files | {"sound.csv": [ZONE.header, csv_line(trip())]}),
        ZONE,
    )
    assert_same_rows(trips_df, make_df(spark, [trip()]))
    assert collect_sorted(skipped_df) == [(name,) for name in sorted(files)]
    assert "skipping the CSV files" in caplog.text


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rows = [
        trip(
            "2024-03-10 02:30:00.000123",
            store_and_fwd_flag=' a,"b" ',
            trip_distance=1e-7,
            fare_amount=1.5e300,
        ),
        dict.fromkeys(ZONE.columns),
    ]
    write_trips_csv(make_df(spark, rows), str(tmp_path / "csv"), ZONE)
    assert_same_rows(
        read_trips_csv(CsvFolder(spark, str(tmp_path / "csv")), ZONE).trips,
        make_df(spark, rows),
    )


def test_open_csv_prefers_folder_over_archive(spark, tmp_path):
    base = write_input_base(tmp_path)
    write_csv_files(tmp_path / "zone_csv", {"a.csv": [ZONE.header]})
    assert [type(open_csv(spark, base, name)) for name in ("zone", "coord")] == [
        CsvFolder,
        CsvArchive,
    ]


def test_single_value_in_any_file_widens_inferred_type(spark):
    files = {
        "b.csv": [
            "ignored",
            "1,3000000000,1.5,2015-01-01 00:00:00,word,,2015-02-30 00:00:00,surplus",
        ],
        "a.csv": [
            "Small,Big,Real,Time,Text,Empty,BadTime",
            *['2,2,"2",,2,"",2015-01-01 00:00:00'] * 50,
            " ",
            "3",
        ],
    }
    assert infer_types(make_csv_archive(spark, files)) == {
        "small": "int",
        "big": "bigint",
        "real": "double",
        "time": "timestamp_ntz",
        "text": "string",
        "empty": "string",
        "badtime": "string",
    }


def test_blank_header_yields_single_default_column(spark):
    assert infer_types(make_csv_archive(spark, {"a.csv": ["", "1,2"]})) == {
        "_c0": "int"
    }


def test_empty_folder_returns_no_trips(spark, tmp_path):
    trips_df, skipped_df = read_trips_csv(CsvFolder(spark, str(tmp_path)), ZONE)
    assert (trips_df.schema, trips_df.count(), skipped_df.count()) == (
        ZONE.schema,
        0,
        0,
    )


def test_empty_and_duplicate_column_names_get_index_suffix(spark):
    df = read_inferred(
        make_csv_archive(spark, {"a.csv": ['x,,X,"a.b, `c`"', "1,2,3,4"]})
    )
    assert (df.columns, collect_sorted(df)) == (
        ["x0", "_c1", "x2", "a.b, `c`"],
        [(1, 2, 3, 4)],
    )
