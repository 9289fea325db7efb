"""Duration, speed, detour and congestion metrics for midday trips with valid coordinates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, count, expr, rint

from cabledger.functions.geo import DistanceFunction, haversine_km, numpy_haversine
from cabledger.operators.quantiles import MEDIAN, P90, quantile_at, with_ranks
from cabledger.operators.ranking import top_rows
from cabledger.operators.trips import measurable_trips, filter_by_pickup_time
from cabledger.settings import MIDDAY_HOURS
from cabledger.sources.layouts import COORD, DROPOFF, PICKUP
from cabledger.sources.reports import deliver
from cabledger.sources.tables import read_trips
from cabledger.sources.workspace import Outputs

SPEED_SQL = """
SELECT
    pickup_hour,
    count(*) AS trips,
    avg(duration_minutes) AS avg_duration_minutes,
    approx_percentile(duration_minutes, array(0.5, 0.9), :accuracy)[0] AS median_duration_minutes,
    approx_percentile(duration_minutes, array(0.5, 0.9), :accuracy)[1] AS p90_duration_minutes,
    avg(speed_kmh) AS avg_speed_kmh,
    3600 * sum(trip_distance_km) / sum(duration_seconds) AS agg_speed_kmh,
    avg(haversine_km) AS avg_haversine_km,
    avg(distance_gap_km) AS avg_distance_gap_km,
    avg(detour_ratio) AS avg_detour_ratio,
    avg(congestion_candidate) AS congestion_candidate_share
FROM measurable_trips
GROUP BY ALL
ORDER BY pickup_hour
"""

_SUM_COLUMNS = (
    "trip_distance_km",
    "speed_kmh",
    "haversine_km",
    "distance_gap_km",
    "detour_ratio",
    "congestion_candidate",
)


def speed_by_hour(measurable: DataFrame) -> DataFrame:
    """Aggregate duration, speed, detour and congestion metrics per pickup hour.

    Trips are pre-aggregated by hour and duration in seconds, which distributes each hour across all tasks.
    The resulting few thousand rows give the means and the exact median and 90th percentile.
    """
    duration_histogram = measurable.groupBy("pickup_hour", "duration_seconds").agg(
        count("*").alias("rows"), *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
    trip_count = F.sum("rows")
    total_seconds = F.sum(expr("rows * duration_seconds"))
    return (
        with_ranks(duration_histogram, ["pickup_hour"], "duration_seconds")
        .groupBy("pickup_hour")
        .agg(
            trip_count.alias("trips"),
            (total_seconds / 60 / trip_count).alias("avg_duration_minutes"),
            (quantile_at("duration_seconds", MEDIAN) / 60).alias(
                "median_duration_minutes"
            ),
            (quantile_at("duration_seconds", P90) / 60).alias("p90_duration_minutes"),
            (F.sum("speed_kmh") / trip_count).alias("avg_speed_kmh"),
            (F.sum("trip_distance_km") / (total_seconds / 3600)).alias("agg_speed_kmh"),
            (F.sum("haversine_km") / trip_count).alias("avg_haversine_km"),
            (F.sum("distance_gap_km") / trip_count).alias("avg_distance_gap_km"),
            (F.sum("detour_ratio") / trip_count).alias("avg_detour_ratio"),
            (F.sum("congestion_candidate") / trip_count).alias(
                "congestion_candidate_share"
            ),
        )
    )


def speed_by_hour_sql(measurable: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute ``speed_by_hour`` in Spark SQL. Percentiles have a relative rank error of up to 1/``accuracy``."""
    measurable.createOrReplaceTempView("measurable_trips")
    return measurable.sparkSession.sql(SPEED_SQL, args={"accuracy": accuracy})


def get_top_trips(measurable: DataFrame, measure: str, k: int = 5) -> DataFrame:
    """Return the ``k`` trips with the highest ``measure``.

    Values are compared at six decimal places so that equal ratios tie despite floating-point error.
    Ties are broken by the trip's recorded values.
    """
    trip_columns = ("vendorid", PICKUP, DROPOFF, "trip_distance")
    geo_columns = ("pickup_latitude", "pickup_longitude", "haversine_km")
    projected = measurable.select(
        *trip_columns, "duration_minutes", *geo_columns, measure
    )
    sort_keys = [
        rint(col(measure) * 1e6).desc(),
        *map(asc_nulls_last, trip_columns + geo_columns),
    ]
    return top_rows(projected, sort_keys, k)


def speed_reports(measurable: DataFrame) -> dict[str, DataFrame]:
    """Build the hourly, slowest-trip and fastest-trip reports, and register the input as the view ``measurable_trips``."""
    measurable.createOrReplaceTempView("measurable_trips")
    return {
        "speed_by_hour": speed_by_hour(measurable),
        "slowest_trips": get_top_trips(measurable, "duration_per_km"),
        "fastest_trips": get_top_trips(measurable, "speed_kmh"),
    }


def _read_measurable_trips(
    spark: SparkSession,
    input_base: str,
    hours: Sequence[int],
    distance: DistanceFunction = haversine_km,
) -> DataFrame:
    return measurable_trips(
        filter_by_pickup_time(read_trips(spark, input_base, COORD), hours=hours),
        distance,
    )


def speed_report(
    spark: SparkSession,
    input_base: str,
    output_base: str | None = None,
    hours: Sequence[int] = MIDDAY_HOURS,
) -> DataFrame:
    """Report duration, speed, detour and congestion metrics per midday pickup hour.

    Also writes the five ``slowest_trips`` and ``fastest_trips``, and registers the underlying
    trips as the temp view ``measurable_trips`` for SQL queries.
    """
    reports = speed_reports(_read_measurable_trips(spark, input_base, hours))
    return deliver(spark, reports, "speed", Outputs.under(spark, output_base))[
        "speed_by_hour"
    ]


def speed_report_sql(
    spark: SparkSession, input_base: str, hours: Sequence[int] = MIDDAY_HOURS
) -> DataFrame:
    """Compute the speed report in Spark SQL, with approximate percentiles."""
    return speed_by_hour_sql(_read_measurable_trips(spark, input_base, hours))


def slowest_trips(
    spark: SparkSession, input_base: str, hours: Sequence[int] = MIDDAY_HOURS
) -> DataFrame:
    """Return the five midday trips with the longest duration per kilometre."""
    return get_top_trips(
        _read_measurable_trips(spark, input_base, hours), "duration_per_km"
    )


def fastest_trips(
    spark: SparkSession, input_base: str, hours: Sequence[int] = MIDDAY_HOURS
) -> DataFrame:
    """Return the five midday trips with the highest speed."""
    return get_top_trips(_read_measurable_trips(spark, input_base, hours), "speed_kmh")


def custom_distance_hourly_trips(
    spark: SparkSession,
    input_base: str,
    hours: Sequence[int] = MIDDAY_HOURS,
    distance: DistanceFunction | None = None,
) -> DataFrame:
    """Report trip count and mean distance per midday hour, using a custom distance function.

    ``distance`` is any function of four coordinate columns, such as a column expression or the
    result of ``geo.make_distance_udf``. The default is the great-circle distance computed with NumPy.
    """
    trips = _read_measurable_trips(
        spark, input_base, hours, distance or numpy_haversine()
    )
    return trips.groupBy("pickup_hour").agg(
        count("*").alias("trips"), avg("haversine_km").alias("avg_distance_km")
    )


def trip_geometry(spark: SparkSession, input_base: str) -> DataFrame:
    """Return the great-circle distance, speed, detour and congestion flag of each trip with valid coordinates."""
    speed_columns = (
        "trip_distance_km",
        "duration_minutes",
        "speed_kmh",
        "duration_per_km",
    )
    geometry_columns = (
        "haversine_km",
        "distance_gap_km",
        "detour_ratio",
        "congestion_candidate",
    )
    measurable = measurable_trips(read_trips(spark, input_base, COORD))
    return measurable.select(
        "vendorid", PICKUP, DROPOFF, *speed_columns, *geometry_columns
    )
