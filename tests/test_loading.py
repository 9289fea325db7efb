"""Tests for the outputs written by the loading jobs. All malformed lines are synthetic."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cabledger.plans.demand.hourly import time_band_summary
from cabledger.plans.loading import ingest, screening, windows, zone_lookup
from cabledger.sources.csv_trips import write_trips_csv
from cabledger.sources.layouts import COORD, PICKUP, ZONE
from cabledger.sources.lookup import read_lookup
from cabledger.sources.tables import read_trips
from tests.compare import assert_same_rows, collect_sorted
from tests.samples import (
    make_arrow_table,
    csv_line,
    make_df,
    trip,
    write_csv_files,
    write_input_base,
)


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that writes CSV files to a folder under the input base path and returns that base path."""

    def write_input_files(folder: str, **files: list[str]) -> str:
        write_csv_files(tmp_path / "in" / folder, files)
        return str(tmp_path / "in")

    return write_input_files


def test_ingest_is_idempotent_and_output_is_usable_as_input(spark, deliver, outputs):
    base = deliver(
        "zone_csv",
        sound=[ZONE.header, *[csv_line(trip())] * 2],
        other=[COORD.header, csv_line(trip())],
    )
    for _ in range(2):
        ingest.ingest_zone_csv(spark, base, outputs.base)
    assert collect_sorted(time_band_summary(spark, f"{outputs.base}/tables")) == [
        ("Morning", 2, 10.0, 2.0, 28.0)
    ]
    [(skipped_path,)] = collect_sorted(
        spark.read.json(outputs.quarantine("zone_trips_skipped_files"))
    )
    assert skipped_path.endswith("/zone_csv/other")


def test_reads_external_parquet_with_different_types_and_column_case(spark, tmp_path):
    expected = make_arrow_table([trip()], ZONE.schema)
    downcasts = {pa.int64(): pa.int32()}
    downcast_table = expected.cast(
        pa.schema(
            (field.name, downcasts.get(field.type, field.type))
            for field in expected.schema
        )
    )
    renamed_table = downcast_table.rename_columns(
        {"vendorid": "VendorID", "pulocationid": "PULocationID"}
    )
    pq.write_table(
        renamed_table,
        tmp_path / "zone_trips.parquet",
        use_deprecated_int96_timestamps=True,
    )
    assert_same_rows(read_trips(spark, str(tmp_path), ZONE), expected)


def test_window_wraps_past_midnight_and_overwrites_previous_window(
    spark, deliver, outputs
):
    in_window = ["2024-05-23 00:00:00", "2024-05-25 23:59:59", "2024-12-24 01:59:59"]
    out_of_window = [
        "2024-05-26 00:00:00",
        "2024-05-23 02:00:00",
        "2023-05-23 22:00:00",
        "2024-01-12 06:00:00",
        None,
    ]
    base = deliver(
        "zone_csv",
        a=[
            ZONE.header,
            *(csv_line(trip(ts, minutes=-10)) for ts in in_window + out_of_window),
        ],
    )
    assert (
        windows.prepare_zone_window(
            spark, base, outputs.base, window_number=245
        ).count()
        == 1
    )
    window_df = windows.prepare_zone_window(spark, base, outputs.base, window_number=22)
    expected = [(ts, ts.hour, ts.day) for ts in map(datetime.fromisoformat, in_window)]
    assert collect_sorted(window_df, PICKUP, "pickup_hour", "pickup_day") == expected


def test_table_is_fully_overwritten_despite_dynamic_partition_overwrite(
    spark, tmp_path, outputs, configure
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    ingest.unified_trips(
        spark, write_input_base(tmp_path / "a", coord_trips=[trip()]), outputs.base
    )
    unified_df = ingest.unified_trips(
        spark, write_input_base(tmp_path / "b", zone_trips=[trip()]), outputs.base
    )
    assert collect_sorted(unified_df, "data_year") == [(2024,)]


def test_every_line_is_either_accepted_or_quarantined(
    spark, deliver, outputs, configure
):
    configure("spark.sql.files.maxPartitionBytes", "150")
    well_formed_trips = [trip(), trip(), trip(vendorid=None, trip_distance=-4.0)]
    malformed_lines = [
        "1,2",
        csv_line(trip()) + ",",
        csv_line(trip(), passenger_count="1.5", fare_amount="$4"),
    ]
    base = deliver(
        "zone_csv",
        a=[ZONE.header, *map(csv_line, well_formed_trips), "", *malformed_lines],
        b=["vendor", csv_line(trip())],
    )
    for _ in range(2):
        rejected_df = screening.csv_quarantine(spark, base, outputs.base)
    assert collect_sorted(
        rejected_df, "line_no", "reason", "bad_column", "raw_line"
    ) == [
        (2, "bad_header", None, csv_line(trip())),
        (6, "too_few_fields", None, malformed_lines[0]),
        (7, "too_many_fields", None, malformed_lines[1]),
        (8, "bad_value", "passenger_count", malformed_lines[2]),
    ]
    accepted_df = spark.read.parquet(
        f"{outputs.screened('zone_lines')}/status=accepted"
    )
    assert_same_rows(
        accepted_df.select(*ZONE.columns), make_df(spark, well_formed_trips)
    )


def test_lookup_load_keeps_first_line_per_id_and_quarantines_the_rest(
    spark, deliver, outputs
):
    base = deliver(
        "lookup_csv",
        a=[
            "id,borough,zone,service",
            ' 01,North,"Elm, Old",',
            "1,South,Oak,Core",
            "x,,,",
        ],
    )
    zone_lookup.zone_lookup_load(spark, base, outputs.base)
    assert collect_sorted(read_lookup(spark, f"{outputs.base}/tables")) == [
        (1, "North", "Elm, Old", None)
    ]
    quarantined_df = spark.read.parquet(outputs.quarantine("lookup_lines"))
    assert collect_sorted(quarantined_df, "line_no", "status") == [
        (3, "repeated"),
        (4, "bad_id"),
    ]


def test_read_lookup_falls_back_to_csv_when_table_is_missing(spark, deliver):
    base = deliver("lookup_csv", a=["id,borough,zone,service", "7,North,Elm,Core"])
    assert collect_sorted(read_lookup(spark, base)) == [(7, "North", "Elm", "Core")]


def test_null_causes_distinguish_missing_empty_and_unparseable_fields(
    spark, deliver, empty_base
):
    lines = [csv_line(trip(), tip_amount=text) for text in ("", '""', "$2")] + [
        csv_line(trip()).rpartition(",")[0]
    ]
    base = deliver("named", a=[ZONE.header, *lines, " "], b=["another header", ",,,"])
    causes = screening.csv_null_causes(
        spark, empty_base, zone_csv=[f"{base}/named/a", f"{base}/named/b"]
    ).collect()
    assert [tuple(row) for row in (causes[0], *causes[19:22])] == [
        (2015, 1, "vendorid", 0, 0, 0, 0, None),
        (2024, 1, "tip_amount", 4, 0, 2, 1, 75.0),
        (2024, 2, "total_amount", 4, 1, 0, 0, 25.0),
        (2024, 3, "vendorid", 4, 0, 0, 0, 0.0),
    ]


def test_export_quarantines_rows_not_representable_in_csv(spark, tmp_path, outputs):
    unexportable_trips = [
        trip(store_and_fwd_flag=""),
        trip(store_and_fwd_flag="N\nY"),
        trip(extra=float("inf")),
    ]
    base = write_input_base(tmp_path / "in", zone_trips=[trip(), *unexportable_trips])
    assert_same_rows(
        ingest.export_zone_csv(spark, base, outputs.base), make_df(spark, [trip()])
    )
    assert_same_rows(
        spark.read.parquet(outputs.quarantine("unexported_zone_trips")),
        make_df(spark, unexportable_trips),
    )
    with pytest.raises(Exception, match="CSV cannot carry"):
        write_trips_csv(
            make_df(spark, unexportable_trips), outputs.export("unfit"), ZONE
        )
