"""Tests for data quality reports and their side outputs against hand-computed results."""

from datetime import date, datetime

from cabledger.plans.quality.overview import eda_metrics_report
from cabledger.plans.quality.soundness import trip_validation_funnel
from tests.compare import approx_rows, collect_sorted
from tests.samples import trip, write_input_base


def test_schema_profile_cross_references_column_positions(report):
    columns = report("schema_profile")
    assert len(columns) == 19 + 17
    assert [columns[index] for index in (1, 5, 7, 19 + 7)] == [
        ("coord_trips", 2, "tpep_pickup_datetime", "timestamp_ntz", 2),
        ("coord_trips", 6, "pickup_longitude", "double", None),
        ("coord_trips", 8, "ratecodeid", "bigint", 6),
        ("zone_trips", 8, "pulocationid", "bigint", None),
    ]


def test_numeric_summary_skips_nulls_and_has_null_stddev_for_single_value(report):
    trips = [
        trip(trip_distance=-1.0),
        *(trip(None, trip_distance=miles) for miles in (1.0, 3.0, None)),
    ]
    rows = [
        row
        for row in report("numeric_summary", zone_trips=trips)
        if row[1] in ("trip_distance", "duration_minutes")
    ]
    assert rows == approx_rows(
        [
            (2015, "duration_minutes", 0, None, None, None, None),
            (2015, "trip_distance", 0, None, None, None, None),
            (2024, "duration_minutes", 1, 10.0, None, 10.0, 10.0),
            (2024, "trip_distance", 3, 1.0, 2.0, -1.0, 3.0),
        ]
    )


def test_log_histogram_bins_include_lower_bound(report):
    trips = [
        trip(trip_distance=miles)
        for miles in (None, -2.0, 0.0, 0.5, 7.999999999999999, 8.0, 15.0)
    ]
    assert [row[1:] for row in report("log_histograms", coord_trips=trips)] == [
        ("total_amount", "positive", 3, 7),
        ("trip_distance", "missing", None, 1),
        ("trip_distance", "negative", None, 1),
        ("trip_distance", "positive", -1, 1),
        ("trip_distance", "positive", 2, 1),
        ("trip_distance", "positive", 3, 2),
        ("trip_distance", "zero", None, 1),
    ]


def test_null_profile_groups_null_keys_and_treats_empty_string_as_non_null(report):
    rows = report(
        "monthly_null_profile",
        zone_trips=[
            trip(extra=None),
            trip(store_and_fwd_flag=""),
            trip(None, vendorid=None),
        ],
    )
    assert len(rows) == 2 * 17
    assert [row for row in rows if row[4]] == [
        (None, None, "tpep_dropoff_datetime", 1, 1, 100.0),
        (None, None, "tpep_pickup_datetime", 1, 1, 100.0),
        (None, None, "vendorid", 1, 1, 100.0),
        (1, date(2024, 1, 1), "extra", 2, 1, 50.0),
    ]


def test_padded_and_duplicate_string_join_keys_match_once(report):
    lines = [
        {"line_no": line_no, "raw_line": line}
        for line_no, line in enumerate(["2,head", " 01 ,a", '"1",b', "7.0,c"], 1)
    ]
    trips = [trip(pulocationid=zone) for zone in (1, 7, 7, None)]
    assert report("text_key_joinability", zone_trips=trips, lookup_csv_lines=lines) == [
        ("dropoff", 4, 0, 0, 4, 1, 0.0),
        ("pickup", 4, 1, 1, 2, 1, 25.0),
    ]


def test_delivery_delay_counts_whole_weeks_between_dates(report):
    late_trips = [
        trip("2024-01-12 23:00") | {"received_at": datetime(2024, 1, day, 3)}
        for day in (13, 18, 19, 26)
    ]
    late_trips += [
        trip(pickup) | {"received_at": datetime(2024, 2, 1)}
        for pickup in (None, "2023-12-31 23:00")
    ]
    assert report("delivery_delay_profile", late_zone_trips=late_trips) == [
        (0, 2, 50.0, 50.0),
        (1, 1, 25.0, 75.0),
        (2, 1, 25.0, 100.0),
    ]


def test_imputation_uses_lower_median_and_smallest_mode(report):
    complete_trips = [
        trip(trip_distance=miles, passenger_count=int(miles), ratecodeid=code)
        for miles, code in ((1.0, 5), (3.0, 2))
    ]
    missing = {"trip_distance": 0.0, "passenger_count": None, "ratecodeid": None}
    trips = [
        *complete_trips,
        trip(**missing),
        trip(pulocationid=9, **missing),
        trip(pulocationid=None),
        trip(pulocationid=None, **missing),
    ]
    assert [
        (row[7], *row[3:6], *row[-3:])
        for row in report("trip_gap_filling", zone_trips=trips)
    ] == [
        (None, None, 0.0, None, False, False, False),
        (9, None, 0.0, None, False, False, False),
        (1, 1, 1.0, 2, True, True, True),
        (1, 1, 1.0, 5, False, False, False),
        (None, 1, 2.0, 1, False, False, False),
        (1, 3, 3.0, 2, False, False, False),
    ]


def test_eda_report_sorts_null_rates_descending_and_writes_schemas_and_anomalies(
    spark, tmp_path, outputs
):
    trips = [
        trip(
            f"2024-01-12 {hour:02}:00", hour, trip_distance=float(hour % 7), extra=None
        )
        for hour in range(9)
    ]
    input_base = write_input_base(
        tmp_path / "in",
        zone_trips=[*trips, trip(minutes=1, vendorid=None, total_amount=-3.0)],
    )
    metrics = eda_metrics_report(spark, input_base, outputs.base).collect()
    null_rates = [
        (row.column_name, row.metric_value)
        for row in metrics
        if row[:2] == (2024, "null_pct")
    ]
    assert null_rates[:3] == [
        ("extra", 90.0),
        ("vendorid", 10.0),
        ("dolocationid", 0.0),
    ]
    anomalies_df = spark.read.json(outputs.metrics("overview", "anomalies"))
    assert collect_sorted(anomalies_df, "kind", "place", "duration_minutes") == [
        *(
            ("distance", rank, minutes)
            for rank, minutes in enumerate([6.0, 5.0, 4.0, 3.0, 2.0], 1)
        ),
        *(
            ("duration", rank, minutes)
            for rank, minutes in enumerate([8.0, 7.0, 6.0, 5.0, 4.0], 1)
        ),
        ("negative_total", 1, 1.0),
    ]
    schemas_df = spark.read.json(outputs.metrics("overview", "schemas"))
    assert collect_sorted(schemas_df.groupBy("table_name").count()) == [
        ("coord_trips", 19),
        ("zone_trips", 17),
    ]


def test_validation_funnel_partitions_trips_by_status(spark, tmp_path, outputs):
    trips = [
        trip(),
        trip(),
        trip(None, total_amount=1.0),
        trip(trip_distance=0.0, total_amount=0.0),
    ]
    input_base = write_input_base(
        tmp_path / "in", zone_trips=trips, coord_trips=[trip(pickup_latitude=0.0)]
    )
    trip_validation_funnel(spark, input_base, outputs.base)

    def read_partition(table, status):
        return collect_sorted(
            spark.read.parquet(f"{outputs.screened(table)}/status={status}"),
            "outcome",
            "total_amount",
        )

    assert read_partition("zone_trips", "accepted") == [("valid", 14.0)] * 2
    assert read_partition("zone_trips", "quarantined") == [
        ("bad_distance", 0.0),
        ("null_time", 1.0),
    ]
    assert read_partition("coord_trips", "quarantined") == [("outside_box", 14.0)]
