"""Fare regression and tip prediction models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr, lit, percentile, rint

from cabledger.operators.frames import union_years
from cabledger.operators.joins import skew_safe_join
from cabledger.operators.quantiles import MEDIAN, quantile_at, with_ranks
from cabledger.operators.regression import fit_two_feature_ols
from cabledger.operators.trips import with_motion_metrics
from cabledger.plans.learning.samples import (
    PLAUSIBLE_DISTANCE,
    PLAUSIBLE_DURATION,
    PLAUSIBLE_FARE,
    PLAUSIBLE_TIP,
    split_by_day,
)
from cabledger.sources.layouts import PICKUP, ZONE
from cabledger.sources.tables import read_trips, read_years
from cabledger.sources.workspace import checkpointed

# Grouping keys for tip rates, ordered from most to least specific.
_TIP_GROUPING_KEYS = (("payment_type", "vendorid"), ("payment_type",))


def fit_tariff(trips: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit an OLS fare model per group, with coefficients ``base_fare``, ``per_mile`` and ``per_minute``."""
    plausible_trips = with_motion_metrics(trips).filter(
        f"{PLAUSIBLE_DURATION} AND {PLAUSIBLE_DISTANCE} AND {PLAUSIBLE_FARE}"
    )
    fits = fit_two_feature_ols(
        plausible_trips, "fare_amount", "trip_distance", "duration_minutes", keys
    ).drop("target_mean")
    return fits.withColumnsRenamed(
        {
            "intercept": "base_fare",
            "first_slope": "per_mile",
            "second_slope": "per_minute",
        }
    )


@dataclass(frozen=True)
class TipModel:
    """Predicts a tip as the fare times the median tip rate for the payment type and vendor.

    The median is used because tips are either zero or a customary share of the fare. Rare or unseen
    payment types and vendors fall back to a coarser group, and finally to the overall rate.
    """

    group_rates: dict[tuple[str, ...], DataFrame]
    overall_rate: float | None

    @classmethod
    def fit(cls, trips: DataFrame, min_trips: int = 20) -> TipModel:
        """Fit all rates in a single scan by counting trips per group and tip rate, rounded to thousandths."""
        per_mille = rint(expr("1000 * tip_amount / fare_amount")).alias("per_mille")
        counts = checkpointed(
            trips.groupBy(*_TIP_GROUPING_KEYS[0], per_mille).agg(
                count("*").alias("rows")
            )
        )
        group_rates = {
            keys: checkpointed(_compute_median_rates(counts, keys, min_trips))
            for keys in _TIP_GROUPING_KEYS
        }
        return cls(
            group_rates,
            counts.agg(percentile("per_mille", 0.5, col("rows")) / 1000).first()[0],
        )

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_tip``, which is null only if the training set was empty."""
        rate_columns = [f"_rate_{level}" for level in range(len(self.group_rates))]
        for rate_column, (keys, rates) in zip(rate_columns, self.group_rates.items()):
            trips = skew_safe_join(
                trips, rates.withColumnRenamed("rate", rate_column), keys, "left"
            )
        rate = coalesce(*rate_columns, lit(self.overall_rate))
        return trips.withColumn("predicted_tip", col("fare_amount") * rate).drop(
            *rate_columns
        )


def _compute_median_rates(
    counts: DataFrame, keys: Sequence[str], min_trips: int
) -> DataFrame:
    ranked = with_ranks(counts, keys, "per_mille").filter(
        col("group_rows") >= min_trips
    )
    return ranked.groupBy(*keys).agg(
        (quantile_at("per_mille", MEDIAN) / 1000).alias("rate")
    )


def predict_held_out_tips(trips: DataFrame) -> DataFrame:
    """Fit a ``TipModel`` on plausible trips from early in each month and predict tips for the held-out days."""
    train_df, test_df = split_by_day(
        trips.filter(f"{PLAUSIBLE_DISTANCE} AND {PLAUSIBLE_FARE} AND {PLAUSIBLE_TIP}")
    )
    scoring_df = test_df.select(
        "vendorid", PICKUP, "payment_type", "trip_distance", "fare_amount", "tip_amount"
    )
    return TipModel.fit(train_df).predict(scoring_df)


def fare_model(spark: SparkSession, input_base: str) -> DataFrame:
    """Estimate each year's effective tariff by regressing fare on distance and duration."""
    return fit_tariff(union_years(read_years(spark, input_base)), ["data_year"])


def tip_prediction(spark: SparkSession, input_base: str) -> DataFrame:
    """Return predicted and actual tips for the last days of each month of 2024, training on the other days."""
    return predict_held_out_tips(read_trips(spark, input_base, ZONE))
