"""Benchmarks that compare alternative implementations of the same report."""

from __future__ import annotations

import contextlib
import io
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    percentile_approx,
    zeroifnull,
)

from cabledger.functions.geo import haversine_km, numpy_haversine
from cabledger.operators.joins import JOIN_STRATEGIES, salted_join, with_join_hint
from cabledger.operators.trips import (
    measurable_trips,
    overall_speed_kmh,
    filter_paid_trips,
    filter_by_pickup_time,
    filter_valid_trips,
)
from cabledger.operators.zones import count_trips_by, zone_labels
from cabledger.plans.demand.hourly import (
    HOUR_KEYS,
    get_busiest_hours,
    busiest_hours_by_sql,
)
from cabledger.plans.revenue.rate_codes import rate_code_counts, rate_code_counts_by_sql
from cabledger.plans.traffic.speed import speed_by_hour, speed_by_hour_sql
from cabledger.settings import DEFAULT_RUN_TAG, MIDDAY_HOURS
from cabledger.sources.csv_files import CsvFolder, open_csv
from cabledger.sources.csv_trips import (
    is_csv_round_trippable,
    read_trips_csv,
    write_trips_csv,
)
from cabledger.sources.layouts import COORD, ZONE
from cabledger.sources.lookup import read_lookup
from cabledger.sources.run_records import Stopwatch
from cabledger.sources.tables import (
    create_small_df,
    read_trips,
    write_json,
    write_table,
)
from cabledger.sources.workspace import Outputs

_TIMINGS_SCHEMA = (
    "run_tag string, report string, choice string, variant string, seconds double, relative_time double,"
    " result_rows bigint, same_result boolean, operators string"
)
# Physical plan operators that distinguish the variants: file scans, joins and Python UDF evaluation.
_PLAN_OPERATOR_PATTERN = re.compile(r"FileScan \w+|\w+Join\b|\w+EvalPython\b")


class Benchmark(NamedTuple):
    """Implementations of a ``report`` that share the same input rows and differ in one design ``choice``.

    The first variant is the baseline. Results must match on all columns except those in ``estimated``.
    """

    report: str
    choice: str
    variants: Mapping[str, Callable[[], DataFrame]]
    estimated: tuple[str, ...] = ()


class _VariantResult(NamedTuple):
    seconds: float
    rows: int
    checksum: int
    operators: str


def run_benchmarks(
    spark: SparkSession, benchmarks: Iterable[Benchmark], run_tag: str, repeats: int = 1
) -> DataFrame:
    """Return each variant's best time over ``repeats`` runs, comparing its time and result with the baseline.

    Nothing is cached, and timings include all the work of building the result. Each variant gets one
    untimed warm-up run to exclude startup costs, then the timed runs are interleaved.
    """
    rows = []
    for report, choice, variants, approx_cols in benchmarks:
        _, *timed_rounds = (
            [_run_variant(build, approx_cols) for build in variants.values()]
            for _ in range(1 + repeats)
        )
        best_runs = dict(zip(variants, map(min, zip(*timed_rounds))))
        baseline = next(iter(best_runs.values()))
        for name, run in best_runs.items():
            same_result = (run.rows, run.checksum) == (baseline.rows, baseline.checksum)
            relative_time = run.seconds / baseline.seconds
            rows.append(
                (
                    run_tag,
                    report,
                    choice,
                    name,
                    run.seconds,
                    relative_time,
                    run.rows,
                    same_result,
                    run.operators,
                )
            )
    return create_small_df(spark, rows, _TIMINGS_SCHEMA)


def _run_variant(
    build: Callable[[], DataFrame], approx_cols: tuple[str, ...]
) -> _VariantResult:
    """Time a variant's planning and execution, forcing evaluation of all columns, including approximate ones."""
    stopwatch = Stopwatch()
    df = build()
    row_count, checksum, _ = df.agg(
        count("*"), _checksum(df.drop(*approx_cols)), _checksum(df)
    ).first()
    return _VariantResult(
        stopwatch.seconds, row_count, checksum, _extract_plan_operators(df)
    )


def _checksum(df: DataFrame) -> Column:
    """Return an aggregate expression for an order-independent checksum of all rows.

    Doubles are cast to float to mask rounding differences caused by summation order.
    """
    columns = (
        col(name).cast("float") if dtype == "double" else name
        for name, dtype in df.dtypes
    )
    return zeroifnull(F.sum(F.hash(*columns)))


def _extract_plan_operators(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        df.explain()
    return ", ".join(sorted(set(_PLAN_OPERATOR_PATTERN.findall(plan.getvalue()))))


def build_standard_benchmarks(
    spark: SparkSession, input_base: str, outputs: Outputs
) -> Iterator[Benchmark]:
    """Yield the main reports' benchmarks: DataFrame API vs. SQL, distance functions, join strategies and file formats."""
    coord_trips = read_trips(spark, input_base, COORD)
    yield _build_busiest_hours_benchmark(read_trips(spark, input_base, ZONE))
    yield from _build_speed_benchmarks(coord_trips)
    yield from _build_rate_code_benchmarks(coord_trips, read_lookup(spark, input_base))
    yield _build_file_format_benchmark(
        read_trips_csv(open_csv(spark, input_base, COORD.name), COORD).trips, outputs
    )


def joined_then_counted(
    trips: DataFrame, lookup: DataFrame, strategy: str
) -> DataFrame:
    """Count paid trips by the name of the zone whose ID equals their rate code.

    The join runs before the aggregation so that the benchmark measures it on every trip. The join key
    is heavily skewed toward one rate code, so shuffle-based strategies must detect and salt that key.
    """
    salt_cols = ("trip_distance", "fare_amount")
    paid_trips = (
        filter_paid_trips(trips)
        .where("ratecodeid IS NOT NULL")
        .select("ratecodeid", *salt_cols)
    )
    zones = zone_labels(lookup, "ratecodeid")
    if strategy == "broadcast":
        return count_trips_by(
            paid_trips.join(with_join_hint(zones, strategy), "ratecodeid"), "zone_name"
        )
    return count_trips_by(
        salted_join(
            paid_trips, zones, ["ratecodeid"], strategy=strategy, spread_by=salt_cols
        ),
        "zone_name",
    )


def _build_busiest_hours_benchmark(trips: DataFrame) -> Benchmark:
    valid_trips = filter_valid_trips(trips)

    def build_dataframe_variant() -> DataFrame:
        """Compute the same aggregates as the SQL query, so that only the API differs."""
        avg_cols = (
            "passenger_count",
            "duration_minutes",
            "trip_distance",
            "total_amount",
        )
        hourly_load = valid_trips.groupBy(*HOUR_KEYS).agg(
            count("*").alias("trips"),
            count_distinct("pulocationid").alias("unique_pickup_zones"),
            *map(_mean, avg_cols),
            F.sum("total_amount").alias("total_revenue"),
        )
        return get_busiest_hours(hourly_load).drop("place")

    variants = {
        "dataframe": build_dataframe_variant,
        "sql": partial(busiest_hours_by_sql, valid_trips),
    }
    return Benchmark("busiest_hours", "entry_point", variants)


def _build_speed_benchmarks(trips: DataFrame) -> Iterator[Benchmark]:
    midday_trips = filter_by_pickup_time(trips, hours=MIDDAY_HOURS)
    native_df, udf_df = (
        measurable_trips(midday_trips, func)
        for func in (haversine_km, numpy_haversine())
    )
    percentile_cols = ("median_duration_minutes", "p90_duration_minutes")

    def build_dataframe_variant() -> DataFrame:
        """Compute hourly speed metrics with approximate percentiles, as the SQL query does."""
        approx_percentiles = percentile_approx("duration_minutes", [0.5, 0.9])
        hourly_metrics = native_df.groupBy("pickup_hour").agg(
            count("*").alias("trips"),
            _mean("duration_minutes"),
            *(
                approx_percentiles[i].alias(name)
                for i, name in enumerate(percentile_cols)
            ),
            _mean("speed_kmh"),
            overall_speed_kmh().alias("agg_speed_kmh"),
            *map(
                _mean,
                (
                    "haversine_km",
                    "distance_gap_km",
                    "detour_ratio",
                    "congestion_candidate",
                ),
            ),
        )
        return hourly_metrics.orderBy("pickup_hour")

    api_variants = {
        "dataframe": build_dataframe_variant,
        "sql": partial(speed_by_hour_sql, native_df),
    }
    yield Benchmark("speed", "entry_point", api_variants, percentile_cols)
    distance_variants = {
        "built_in": partial(speed_by_hour, native_df),
        "pandas_udf": partial(speed_by_hour, udf_df),
    }
    yield Benchmark("speed", "distance_routine", distance_variants)


def _build_rate_code_benchmarks(
    trips: DataFrame, lookup: DataFrame
) -> Iterator[Benchmark]:
    api_variants = {
        "dataframe": partial(rate_code_counts, trips),
        "sql": partial(rate_code_counts_by_sql, trips),
    }
    yield Benchmark("rate_codes", "entry_point", api_variants)
    join_variants = {
        name: partial(joined_then_counted, trips, lookup, name)
        for name in JOIN_STRATEGIES
    }
    yield Benchmark("rate_codes_by_zone_name", "join_strategy", join_variants)


def _build_file_format_benchmark(trips: DataFrame, outputs: Outputs) -> Benchmark:
    """Write the same trips as Parquet and plain CSV, and return a benchmark that reads each format.

    Timings include file listing and header validation.
    """
    spark = trips.sparkSession
    parquet_path = outputs.export("timed_parquet")
    csv_path = outputs.export("timed_csv")
    write_trips_csv(
        write_table(trips.where(is_csv_round_trippable(COORD)), parquet_path),
        csv_path,
        COORD,
    )
    format_variants = {
        "parquet": lambda: rate_code_counts(
            spark.read.schema(COORD.schema).parquet(parquet_path)
        ),
        "csv": lambda: rate_code_counts(
            read_trips_csv(CsvFolder(spark, csv_path), COORD).trips
        ),
    }
    return Benchmark("rate_codes", "file_format", format_variants)


def _mean(column: str) -> Column:
    return avg(column).alias(f"avg_{column}")


def report_timing_comparison(
    spark: SparkSession,
    input_base: str,
    output_base: str | None = None,
    run_tag: str = DEFAULT_RUN_TAG,
    repeats: int = 1,
) -> DataFrame:
    """Benchmark every variant of the main reports, and write the timings as JSON under ``run_tag``.

    Give each cluster configuration its own tag to compare configurations as well.
    """
    outputs = Outputs.under(spark, output_base)
    path = outputs.metrics("report_timings", run_tag)
    return write_json(
        run_benchmarks(
            spark,
            build_standard_benchmarks(spark, input_base, outputs),
            run_tag,
            repeats,
        ),
        path,
    )
