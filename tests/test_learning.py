"""Tests for the models: holdout accuracy, data leakage and handling of insufficient data."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from cabledger.crosscheck import expand_sql
from cabledger.functions.geo import in_bounding_box
from cabledger.operators.clustering import kmeans
from cabledger.plans.learning.discovery import (
    CITY_PROJECTION,
    find_hotspots,
    pickup_hotspots,
    score_trip_anomalies,
)
from cabledger.plans.learning.durations import (
    duration_prediction,
    predict_held_out_durations,
)
from cabledger.plans.learning.fares import (
    fit_tariff,
    predict_held_out_tips,
    tip_prediction,
)
from cabledger.plans.learning.forecast import forecast_load, hourly_load_forecast
from cabledger.plans.learning.samples import (
    PLAUSIBLE_DISTANCE,
    PLAUSIBLE_DURATION,
    PLAUSIBLE_FARE,
    PLAUSIBLE_TIP,
)
from cabledger.settings import CITY_BOUNDS
from cabledger.sources.layouts import COORD, DROPOFF
from cabledger.sources.tables import read_trips
from tests.compare import assert_same_rows, query_duckdb, collect_sorted
from tests.samples import make_df, trip

HOLDOUT_PICKUP = "2024-01-28 06:00"
DECEMBER = date(2024, 12, 1)


def aggregate_training_days(agg_expr, conditions, base):
    where_clause = " AND ".join(
        ["data_year = 2024", "day(pickup_date) <= 24", *conditions]
    )
    return query_duckdb(
        expand_sql(f"SELECT {agg_expr} FROM $derived_trips WHERE {where_clause}"), base
    )[0][0].as_py()


def test_fit_tariff_recovers_exact_coefficients(spark):
    features = [(1.0, 5), (2.0, 30), (8.0, 20), (3.5, 11)]
    trips = [
        trip(
            minutes=minutes,
            trip_distance=miles,
            fare_amount=3 + 2.5 * miles + 0.4 * minutes,
        )
        for miles, minutes in features
    ]
    assert collect_sorted(fit_tariff(make_df(spark, trips), ["vendorid"])) == [
        pytest.approx((1, 4, 3, 2.5, 0.4, 1))
    ]


def test_fit_tariff_returns_null_for_collinear_features(spark):
    trips = [
        trip(minutes=3 * step, trip_distance=0.1 * step, fare_amount=5.0 + step)
        for step in range(1, 30)
    ]
    assert collect_sorted(fit_tariff(make_df(spark, trips), ["vendorid"])) == [
        (1, 29, None, None, None, None)
    ]


def test_duration_model_beats_median_baseline(spark, sample_base):
    predictions = duration_prediction(spark, sample_base).toArrow().to_pandas()
    median = aggregate_training_days(
        "median(duration_minutes)",
        [PLAUSIBLE_DURATION, PLAUSIBLE_DISTANCE],
        sample_base,
    )
    actual = predictions.duration_minutes
    assert predictions.predicted_minutes.between(1, 180).all()
    assert (predictions.predicted_minutes - actual).abs().mean() < 0.6 * (
        median - actual
    ).abs().mean()


def test_tip_model_beats_mean_baseline(spark, sample_base):
    predictions = tip_prediction(spark, sample_base).toArrow().to_pandas()
    mean = aggregate_training_days(
        "avg(tip_amount)",
        [PLAUSIBLE_DISTANCE, PLAUSIBLE_FARE, PLAUSIBLE_TIP],
        sample_base,
    )
    assert (predictions.predicted_tip >= 0).all()
    assert (predictions.predicted_tip - predictions.tip_amount).abs().mean() < 0.6 * (
        mean - predictions.tip_amount
    ).abs().mean()


@pytest.mark.parametrize(
    ("predict", "outcomes", "other_outcome"),
    [
        (predict_held_out_durations, [DROPOFF, "duration_minutes"], {"minutes": 170}),
        (
            predict_held_out_tips,
            ["tip_amount"],
            {"tip_amount": 90.0, "total_amount": 102.0},
        ),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, predict, outcomes, other_outcome
):
    training_trips = [
        trip(minutes=4 * miles, trip_distance=float(miles)) for miles in range(1, 30)
    ]
    baseline_df, perturbed_df = (
        make_df(spark, training_trips + [trip(HOLDOUT_PICKUP, **overrides)] * 50)
        for overrides in ({}, other_outcome)
    )
    assert_same_rows(
        predict(baseline_df).drop(*outcomes), predict(perturbed_df).drop(*outcomes)
    )


@pytest.mark.parametrize(
    ("predict", "learnt"),
    [(predict_held_out_durations, 10.0), (predict_held_out_tips, 2.0)],
)
def test_unseen_categories_get_predictions_unless_training_set_is_empty(
    spark, predict, learnt
):
    categorical_cols = ("vendorid", "payment_type", "pulocationid", "dolocationid")
    unseen_trips = [
        trip(HOLDOUT_PICKUP, **dict.fromkeys(categorical_cols, code))
        for code in (None, 999)
    ]
    for training_trips, expected in (([trip()], pytest.approx(learnt)), ([], None)):
        assert [
            row[-1]
            for row in predict(make_df(spark, training_trips + unseen_trips)).collect()
        ] == [expected] * 2


def test_forecast_beats_seasonal_naive_baseline(spark, sample_base):
    forecast = hourly_load_forecast(spark, sample_base).toArrow().to_pandas()
    last_week_sql = """
        SELECT isodow(pickup_date) - 1 AS weekday, pickup_hour, count(*) AS trips
        FROM $valid_trips WHERE pickup_date BETWEEN '2024-11-24' AND '2024-11-30' GROUP BY ALL
    """
    last_week_counts = (
        query_duckdb(expand_sql(last_week_sql), sample_base)
        .to_pandas()
        .set_index(["weekday", "pickup_hour"])
        .trips
    )
    baseline = [
        last_week_counts.get((day.weekday(), hour), 0)
        for day, hour in zip(forecast.pickup_date, forecast.pickup_hour)
    ]
    assert len(forecast) == 744 and (forecast.forecast_trips >= 0).all()
    assert sum((forecast.forecast_trips - forecast.actual_trips) ** 2) < 0.8 * sum(
        (baseline - forecast.actual_trips) ** 2
    )


@pytest.mark.parametrize("days_of_history", [0, 2, 60])
def test_forecast_extrapolates_constant_load_and_ignores_future_data(
    spark, days_of_history
):
    history = [
        trip(datetime(2024, 11, 30, 8) - timedelta(days=days_ago))
        for days_ago in range(days_of_history)
    ] * 3
    forecast = forecast_load(
        make_df(spark, history + [trip("2024-12-02 08:30")] * 500), DECEMBER
    ).collect()
    assert len(forecast) == 744 and sum(row.actual_trips for row in forecast) == 500
    for row in forecast:
        assert row.forecast_trips == pytest.approx(
            3 if history and row.pickup_hour == 8 else 0
        )


def test_hotspots_are_compact_converged_and_correctly_counted(spark, any_base):
    pickups_df = read_trips(spark, any_base, COORD).where(
        in_bounding_box(CITY_BOUNDS, "pickup")
    )
    points = (
        np.array(
            pickups_df.select("pickup_latitude", "pickup_longitude").collect()
        ).reshape(-1, 2)
        * CITY_PROJECTION
    )
    hotspots = collect_sorted(pickup_hotspots(spark, any_base))
    assert [hotspot[0] for hotspot in hotspots] == list(
        range(1, min(20, len(np.unique(points, axis=0))) + 1)
    )
    if not hotspots:
        return
    assert hotspots == sorted(hotspots, key=lambda hotspot: hotspot[1:3])
    squared_distances = (
        (points[:, None] - np.array(hotspots)[:, 1:3] * CITY_PROJECTION) ** 2
    ).sum(axis=2)
    assignments = squared_distances.argmin(axis=1)
    cost = squared_distances.min(axis=1)
    assert [hotspot[3] for hotspot in hotspots] == list(np.bincount(assignments))
    assert [hotspot[4] for hotspot in hotspots] == pytest.approx(
        np.bincount(assignments, cost), abs=1e-6
    )
    cluster_means = (
        pd.DataFrame(points).groupby(assignments).transform("mean").to_numpy()
    )
    assert cost.sum() <= 0.1 * ((points - points.mean(axis=0)) ** 2).sum()
    assert ((points - cluster_means) ** 2).sum() >= 0.95 * cost.sum()


def test_nearby_points_get_separate_hotspots_when_fewer_than_k(spark):
    latitudes = [40.7, 40.700001, 40.700002, 40.9]
    trips_df = make_df(
        spark,
        [trip(pickup_latitude=latitude) for latitude in [*latitudes * 3, 0.0, None]],
        COORD.schema,
    )
    assert collect_sorted(find_hotspots(trips_df)) == [
        (i, latitude, -73.985, 3, 0.0) for i, latitude in enumerate(latitudes, 1)
    ]


def test_injected_anomalies_are_flagged_and_attributed_to_correct_feature(
    spark, sample_base
):
    anomaly_overrides = {
        "fare": {"fare_amount": 900.0},
        "duration": {"minutes": 5000},
        "detour": {"dropoff_latitude": 40.95},
    }
    injected_trips = [
        trip(vendorid=100 + i, **overrides)
        for i, overrides in enumerate([*anomaly_overrides.values(), {}])
    ]
    trips_df = read_trips(spark, sample_base, COORD).union(
        make_df(spark, injected_trips, COORD.schema)
    )
    scored_df = score_trip_anomalies(trips_df)
    *anomaly_rows, control_row = collect_sorted(
        scored_df.where("vendorid >= 100"), "vendorid", "is_anomaly", "oddest_aspect"
    )
    assert [row[1:] for row in anomaly_rows] == [
        (True, feature) for feature in anomaly_overrides
    ]
    assert control_row[1] is False
    row_count, anomaly_count, median_score = scored_df.agg(
        count("*"), count_if("is_anomaly"), F.median("anomaly_score")
    ).first()
    assert (
        row_count == trips_df.count()
        and anomaly_count < 0.1 * row_count
        and abs(median_score) < 0.5
    )


def test_anomaly_score_uses_only_non_null_features(spark):
    trips = [trip()] * 5 + [
        trip(pickup_latitude=None, fare_amount=None),
        dict.fromkeys(COORD.columns),
    ]
    scored_df = score_trip_anomalies(make_df(spark, trips, COORD.schema))
    assert (
        collect_sorted(scored_df, "aspects_used", "is_anomaly")
        == [(0, None), (2, False)] + [(4, False)] * 5
    )


def test_kmeans_raises_when_not_converged(spark):
    points_df = spark.range(100).selectExpr(
        "40.7D + id / 1000 AS latitude", "-74D AS longitude"
    )
    with pytest.raises(RuntimeError, match="has not settled"):
        kmeans(points_df, 3, CITY_PROJECTION, cell_km=1000, max_passes=1)
