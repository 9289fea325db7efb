"""Fleet occupancy per hour and net cab flow per zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, floor, greatest, lit

from cabledger.functions.clock import (
    SECONDS_PER_HOUR,
    epoch_seconds,
    from_epoch_seconds,
    hour_of,
    time_band,
    timestamp_ntz_literal,
)
from cabledger.operators.frames import unpivot_groups
from cabledger.operators.trips import filter_routed_trips, filter_valid_trips
from cabledger.operators.zones import zone_labels
from cabledger.sources.layouts import DROPOFF, PICKUP, ZONE
from cabledger.sources.lookup import read_lookup
from cabledger.sources.tables import read_trips


def compute_hourly_occupancy(trips: DataFrame, year: int) -> DataFrame:
    """Compute the peak and mean number of concurrent trips for every hour of ``year``.

    Each valid trip is active from its pickup second (inclusive) to its dropoff second (exclusive),
    regardless of its duration or start date.

    A sweep line avoids a self-join: each trip emits +1 at pickup and -1 at dropoff. The running sum
    is computed in two stages: over at most 3,600 seconds within each hour, then across hours.
    """
    start_date = date(year, 1, 1)
    end_date = date(year + 1, 1, 1)
    start_hour, end_hour = (
        (day - date(1970, 1, 1)).days * 24 for day in (start_date, end_date)
    )
    valid_trips = filter_valid_trips(
        trips.filter(
            (col(PICKUP) < timestamp_ntz_literal(end_date))
            & (col(DROPOFF) > timestamp_ntz_literal(start_date))
        )
    )
    start_second = greatest(epoch_seconds(PICKUP), lit(start_hour * SECONDS_PER_HOUR))
    endpoints = {
        "pickup": {"second": start_second, "change": lit(1)},
        "dropoff": {"second": epoch_seconds(DROPOFF), "change": lit(-1)},
    }
    # Add a zero delta at the start of every hour so hours without events still report trips in progress.
    hour_starts = trips.sparkSession.range(start_hour, end_hour).selectExpr(
        f"id * {SECONDS_PER_HOUR}", "0"
    )
    deltas = (
        valid_trips.select(unpivot_groups("end", endpoints))
        .drop("end")
        .union(hour_starts)
        .filter(col("second") < end_hour * SECONDS_PER_HOUR)
        .groupBy("second")
        .agg(F.sum("change").alias("change"))
        .withColumn("hour", floor(col("second") / SECONDS_PER_HOUR))
    )
    hour_window = Window.partitionBy("hour").orderBy("second")
    hourly_deltas = (
        deltas.withColumn("rise", F.sum("change").over(hour_window))
        .groupBy("hour")
        .agg(
            F.sum("change").alias("net_change"),
            F.max("rise").alias("peak_rise"),
            F.sum(expr(f"change * ((hour + 1) * {SECONDS_PER_HOUR} - second)")).alias(
                "added_seconds"
            ),
        )
    )
    active_at_hour_start = F.sum("net_change").over(Window.orderBy("hour")) - col(
        "net_change"
    )
    return hourly_deltas.withColumn("carried_over", active_at_hour_start).select(
        from_epoch_seconds(col("hour") * SECONDS_PER_HOUR).alias("hour_start"),
        expr("carried_over + peak_rise").alias("peak_cabs"),
        expr(f"carried_over + added_seconds / {SECONDS_PER_HOUR}").alias("mean_cabs"),
    )


def compute_zone_net_flow(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute pickups, dropoffs and net inflow (``spare_cabs``) per zone and time band.

    Uses valid trips with both zone IDs. Each endpoint counts in its own time band, so ``spare_cabs``
    sums to 0 overall. A negative value means empty cabs must be repositioned into the zone.
    """
    endpoints = {
        "pickup": {"locationid": col("pulocationid"), "hour": hour_of(PICKUP)},
        "dropoff": {"locationid": col("dolocationid"), "hour": hour_of(DROPOFF)},
    }
    zone_counts = (
        filter_routed_trips(trips)
        .select(unpivot_groups("end", endpoints))
        .groupBy("locationid", time_band("hour").alias("time_band"))
        .agg(
            *(
                count_if(col("end") == endpoint).alias(f"{endpoint}s")
                for endpoint in endpoints
            )
        )
    )
    return zone_counts.join(
        zone_labels(lookup, "locationid"), "locationid", "left"
    ).selectExpr(
        "locationid",
        "zone_name",
        "time_band",
        "pickups",
        "dropoffs",
        "dropoffs - pickups AS spare_cabs",
    )


def cabs_on_the_road(spark: SparkSession, input_base: str) -> DataFrame:
    """Report the peak and mean number of occupied cabs in every hour of 2024, for fleet sizing."""
    return compute_hourly_occupancy(read_trips(spark, input_base, ZONE), ZONE.year)


def zone_cab_balance(spark: SparkSession, input_base: str) -> DataFrame:
    """Report net cab flow per zone and time band, for repositioning empty cabs."""
    return compute_zone_net_flow(
        read_trips(spark, input_base, ZONE), read_lookup(spark, input_base)
    )
