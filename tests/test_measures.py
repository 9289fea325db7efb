"""Test distances, rounding to cents, correlations and trip rule boundaries against hand-computed values."""

import math
import random
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col

from cabledger.functions.geo import (
    EARTH_RADIUS_KM,
    KM_PER_MILE,
    haversine_km,
    numpy_haversine,
    make_distance_udf,
)
from cabledger.functions.money import cents
from cabledger.functions.stats import pearson
from cabledger.operators.trips import measurable_trips
from cabledger.operators.validation import (
    billing_rules,
    geometry_rules,
    first_failed_rule,
)
from cabledger.plans.traffic.speed import custom_distance_hourly_trips
from cabledger.sources.layouts import COORD, DROPOFF
from cabledger.sources.tables import create_small_df
from tests.compare import collect_sorted
from tests.samples import make_df, trip, write_input_base

KM_PER_DEGREE = EARTH_RADIUS_KM * math.pi / 180


def compute_distances(spark, distance_fn, point_pairs):
    df = create_small_df(spark, point_pairs, "a double, b double, c double, d double")
    return [km for (km,) in df.select(distance_fn(*map(col, df.columns))).collect()]


@pytest.mark.parametrize("in_python", [False, True])
def test_haversine_matches_known_distances(spark, in_python):
    degrees_apart = {
        (40, -74, 41, -74): 1,
        (0, 179, 0, -179): 2,
        (12, 5, 12, 5): 0,
        (8, -170, -8, 10): 180,
    }
    distance_fn = numpy_haversine() if in_python else haversine_km
    *distances, null_input_distance = compute_distances(
        spark, distance_fn, [*degrees_apart, (40, None, 41, -74)]
    )
    assert distances == pytest.approx(
        [degrees * KM_PER_DEGREE for degrees in degrees_apart.values()]
    )
    assert null_input_distance is None


def test_haversine_is_symmetric_and_matches_numpy_implementation(spark):
    point_pairs = np.random.default_rng(2).uniform(
        [-90, -180] * 2, [90, 180] * 2, (500, 4)
    )
    forward_distances = compute_distances(spark, haversine_km, point_pairs.tolist())
    assert (
        compute_distances(spark, haversine_km, point_pairs[:, [2, 3, 0, 1]].tolist())
        == forward_distances
    )
    assert compute_distances(
        spark, numpy_haversine(), point_pairs.tolist()
    ) == pytest.approx(forward_distances, rel=1e-9)


def test_custom_distance_function_is_used_to_filter_trips(spark, tmp_path):
    trips = [
        trip("2015-05-05 12:00", dropoff_latitude=latitude)
        for latitude in (40.756, 40.765, 40.785, None)
    ]
    base = write_input_base(tmp_path, coord_trips=trips)

    def latitude_distance(lat1, lon1, lat2, lon2):
        return (lat2 - lat1) * 100

    for distance_fn in (latitude_distance, make_distance_udf(latitude_distance)):
        assert collect_sorted(
            custom_distance_hourly_trips(spark, base, distance=distance_fn)
        ) == [(12, 2, pytest.approx(2.0))]


def test_cents_matches_decimal_half_up_rounding(spark):
    rng = random.Random(3)
    amounts = [
        "1.005",
        "2.675",
        "-1.005",
        "0.004",
        "1234567.895",
        *(f"{rng.uniform(-99, 99):.3f}" for _ in range(2000)),
    ]
    actual = (
        create_small_df(
            spark, [(float(amount),) for amount in amounts], "amount double"
        )
        .select(cents("amount"))
        .collect()
    )
    assert [value for (value,) in actual] == [
        int((Decimal(amount) * 100).quantize(1, ROUND_HALF_UP)) for amount in amounts
    ]


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        (
            [(1, 2), (2, 1), (3, 6), (None, 50), (50, None)],
            pytest.approx(np.corrcoef([1, 2, 3], [2, 1, 6])[0, 1]),
        ),
        ([(0.1, 1), (0.1, 2), (0.1, 3), (7, None)], None),
        ([(1, 2)], None),
        ([], None),
    ],
)
def test_correlation_uses_complete_pairs_and_is_null_where_undefined(
    spark, pairs, expected
):
    df = create_small_df(spark, pairs, "x double, y double")
    assert df.agg(pearson(col("x"), col("y"))).first()[0] == expected


def test_billing_validation_reports_first_failed_rule(spark):
    cases = [
        (trip(), "valid"),
        (trip(trip_distance=0.0, **{DROPOFF: None}), "null_time"),
        (trip(minutes=0.01, trip_distance=0.0), "bad_duration"),
        (trip(trip_distance=None, total_amount=-1.0), "bad_distance"),
        (trip(total_amount=0.0), "bad_total"),
    ]
    actual = (
        make_df(spark, (row for row, _ in cases))
        .select(first_failed_rule(billing_rules()))
        .collect()
    )
    assert [name for (name,) in actual] == [name for _, name in cases]


def test_city_bounding_box_is_inclusive(spark):
    cases = [
        (
            trip(
                pickup_latitude=40.5,
                pickup_longitude=-74.25,
                dropoff_latitude=40.95,
                dropoff_longitude=-73.7,
            ),
            "valid",
        ),
        (trip(pickup_latitude=40.499999), "outside_box"),
        (trip(dropoff_longitude=-73.699999), "outside_box"),
        (trip(dropoff_latitude=None), "outside_box"),
        (
            trip(
                dropoff_latitude=40.755 + 0.199 / KM_PER_DEGREE,
                dropoff_longitude=-73.985,
            ),
            "too_short",
        ),
        (
            trip(
                dropoff_latitude=40.755 + 0.201 / KM_PER_DEGREE,
                dropoff_longitude=-73.985,
            ),
            "valid",
        ),
    ]
    actual = (
        make_df(spark, (row for row, _ in cases), COORD.schema)
        .select(first_failed_rule(geometry_rules()))
        .collect()
    )
    assert [name for (name,) in actual] == [name for _, name in cases]


def test_congestion_requires_at_least_1_km_and_speed_below_10_kmh(spark):
    expected_flags = {(1, 6): 0, (1, 6.1): 1, (0.99, 60): 0}
    trips = [
        trip(minutes=minutes, trip_distance=km / KM_PER_MILE)
        for km, minutes in expected_flags
    ]
    actual = measurable_trips(make_df(spark, trips, COORD.schema)).collect()
    assert [row.congestion_candidate for row in actual] == list(expected_flags.values())
