"""Trip duration prediction."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, log, log1p, when

from cabledger.functions.clock import date_of, hour_of, weekend_flag
from cabledger.operators.regression import add_effects, fit_effects, fit_two_feature_ols
from cabledger.operators.trips import with_motion_metrics
from cabledger.plans.learning.samples import (
    PLAUSIBLE_DISTANCE,
    PLAUSIBLE_DURATION,
    split_by_day,
)
from cabledger.sources.layouts import DROPOFF, PICKUP, ROUTE_KEYS, ZONE
from cabledger.sources.tables import read_trips


@dataclass(frozen=True)
class DurationModel:
    """A distance-based duration baseline with multiplicative effects for hour, pickup zone and dropoff zone.

    The model is fitted in log space, where effects are additive and slow trips do not skew the estimate.
    """

    curve: Column
    effects: dict[str, DataFrame]

    @classmethod
    def fit(cls, trips: DataFrame) -> DurationModel:
        """Fit on trips with ``duration_minutes`` in two scans: one for the baseline curve, one for the effects."""
        training = trips.withColumns(
            _build_features() | {"log_minutes": log("duration_minutes")}
        )
        ols = fit_two_feature_ols(
            training, "log_minutes", "log_miles", "log_miles_squared"
        ).first()
        if ols.intercept is None:
            curve = lit(ols.target_mean).cast("double")
        else:
            curve = (
                ols.intercept
                + col("log_miles") * ols.first_slope
                + col("log_miles_squared") * ols.second_slope
            )
        residuals = training.withColumn("residual", col("log_minutes") - curve)
        return cls(
            curve, fit_effects(residuals, "residual", ("hour_slot", *ROUTE_KEYS))
        )

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_minutes``, clipped to [1, 180]. It is null only if the training set was empty."""
        with_baseline = trips.withColumns(_build_features()).withColumn(
            "estimate", self.curve
        )
        predicted_minutes = when(
            isnotnull("estimate"), expr("least(greatest(exp(estimate), 1), 180)")
        )
        with_effects = add_effects(with_baseline, "estimate", self.effects)
        return with_effects.select(
            *trips.columns, predicted_minutes.alias("predicted_minutes")
        )


def _build_features() -> dict[str, Column]:
    return {
        "log_miles": log1p("trip_distance"),
        "log_miles_squared": F.pow(log1p("trip_distance"), 2),
        "hour_slot": weekend_flag(date_of(PICKUP)) * 24 + hour_of(PICKUP),
    }


def predict_held_out_durations(trips: DataFrame) -> DataFrame:
    """Train a ``DurationModel`` on plausible trips from early in each month and predict the held-out later ones."""
    training, held_out = split_by_day(
        with_motion_metrics(trips).filter(
            f"{PLAUSIBLE_DURATION} AND {PLAUSIBLE_DISTANCE}"
        )
    )
    prediction_input = held_out.select(
        "vendorid", PICKUP, DROPOFF, *ROUTE_KEYS, "trip_distance", "duration_minutes"
    )
    return DurationModel.fit(training).predict(prediction_input)


def duration_prediction(spark: SparkSession, input_base: str) -> DataFrame:
    """Report predicted and actual minutes for the last days of each month in 2024, training on the other days."""
    return predict_held_out_durations(read_trips(spark, input_base, ZONE))
