"""Tests for the full pipeline run, run records, output inventories and benchmarks."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cabledger.crosscheck import load_crosscheck_sql, expand_sql
from cabledger.plans.operations import full_run, housekeeping, timing
from cabledger.sources.inventory import build_folder_inventory
from cabledger.sources.layouts import COORD
from cabledger.sources.lookup import read_lookup
from cabledger.sources.run_records import RunLog
from cabledger.sources.tables import read_trips, write_table
from tests.compare import assert_same_rows, query_duckdb, plan_of, collect_sorted
from tests.samples import generate_edge_case_tables, write_input_base


def read_run_record(outputs, job_name, run_tag="default"):
    files = Path(outputs.metrics(job_name, run_tag)).glob("*.json")
    return json.loads("".join(file.read_text() for file in files))


def compute_expected_stage_results(input_base, staging_dir):
    """Compute each stage's expected result in DuckDB, using the loading stages' outputs as the reports' trip tables."""
    loading_stages = ("ingest_coord_csv", "prepare_coord_window", "prepare_zone_window")
    results = {
        name: query_duckdb(load_crosscheck_sql(name), input_base)
        for name in loading_stages
    }
    reports_by_source = {
        "prepare_coord_window": (
            "eda_metrics_report",
            "route_tip_correlation_report",
            "hourly_load_report",
        ),
        "ingest_coord_csv": ("speed_report", "rate_code_report"),
    }
    for coord_source, reports in reports_by_source.items():
        staged_base = write_input_base(
            staging_dir / coord_source, **generate_edge_case_tables()
        )
        for table, source in (
            ("coord_trips", coord_source),
            ("zone_trips", "prepare_zone_window"),
        ):
            raw_columns = [
                name
                for name in results[source].column_names
                if name not in ("pickup_hour", "pickup_day")
            ]
            pq.write_table(
                results[source].select(raw_columns), f"{staged_base}/{table}.parquet"
            )
        results |= {
            name: query_duckdb(load_crosscheck_sql(name), staged_base)
            for name in reports
        }
    return results


def test_interrupted_full_run_resumes_without_reloading(
    spark, rough_base, outputs, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(full_run, "speed_reports", interrupt)
        full_run.run_all_reports(spark, rough_base, outputs.base)
    ingest_record = read_run_record(outputs, "ingest_coord_csv")
    counts = dict(
        collect_sorted(full_run.run_all_reports(spark, rough_base, outputs.base))
    )

    expected = compute_expected_stage_results(rough_base, tmp_path)
    expected_counts = {name: result.num_rows for name, result in expected.items()}
    # The prepared tables add three null-rate rows: two for pickup_hour and one for pickup_day.
    expected_counts["eda_metrics_report"] += 3
    assert (
        counts
        == expected_counts
        == {name: read_run_record(outputs, name)["output_rows"] for name in counts}
    )
    assert read_run_record(outputs, "ingest_coord_csv") == ingest_record
    report_paths = {
        "hourly_load_report": outputs.report("hourly_load", "window_busiest_hours"),
        "speed_report": outputs.report("speed", "speed_by_hour"),
        "rate_code_report": outputs.report("rate_codes"),
        "route_tip_correlation_report": outputs.report("routes_and_tips"),
    }
    for name, path in report_paths.items():
        assert_same_rows(spark.read.parquet(path), expected[name])


def test_full_run_on_empty_input_emits_fixed_metric_rows(spark, empty_base):
    counts = dict(collect_sorted(full_run.run_all_reports(spark, empty_base)))
    assert len(counts) == 8
    assert {name: row_count for name, row_count in counts.items() if row_count} == {
        "eda_metrics_report": 42,
        "route_tip_correlation_report": 6,
    }


def test_stage_reruns_only_when_files_or_window_change(spark, outputs, tmp_path):
    source, runs = tmp_path / "source.txt", []

    def copy_source():
        runs.append(source.read_text())
        return write_table(spark.read.text(str(source)), outputs.table("copy"))

    stage = full_run.Stage(copy_source, [str(source)], outputs.table("copy"))
    run_log = RunLog(spark, outputs)
    source.write_text("a")
    assert (stage.run(run_log), stage.run(run_log), len(runs)) == (1, 1, 1)
    source.write_text("a\nb")
    assert (stage.run(run_log), len(runs)) == (2, 2)
    write_table(spark.range(5), outputs.table("copy"))
    assert (stage.run(run_log), len(runs)) == (2, 3)
    assert (stage.run(RunLog(spark, outputs, window_number=2)), len(runs)) == (2, 4)


def test_next_run_picks_up_input_changed_during_stage(spark, outputs, tmp_path):
    source = tmp_path / "source.txt"

    def copy_then_modify():
        written = write_table(spark.read.text(str(source)), outputs.table("copy"))
        source.write_text("a\nb")
        return written

    stage = full_run.Stage(copy_then_modify, [str(source)], outputs.table("copy"))
    run_log = RunLog(spark, outputs)
    source.write_text("a")
    assert (stage.run(run_log), stage.run(run_log)) == (1, 2)


def test_run_record_has_standard_and_job_specific_fields(spark, any_base, outputs):
    [record] = housekeeping.run_metrics_record(
        spark, any_base, outputs.base, run_tag="trial"
    ).collect()
    counts_sql = "SELECT (SELECT count(*) FROM zone_trips) AS input_rows, count(*) AS valid_rows FROM $valid_trips"
    assert record.execution_time_seconds > 0
    assert read_run_record(outputs, "validate_trips", "trial") == record.asDict()
    assert record.asDict() == {
        "job_name": "validate_trips",
        "window_number": 245,
        "run_tag": "trial",
        "application_id": spark.sparkContext.applicationId,
        "execution_time_seconds": record.execution_time_seconds,
        **query_duckdb(expand_sql(counts_sql), any_base).to_pylist()[0],
    }


def test_inventory_matches_row_counts_and_files_on_disk(spark, any_base, outputs):
    inventory = housekeeping.output_inventory(spark, any_base, outputs.base).toArrow()
    sql = "SELECT day(tpep_pickup_datetime)::INT AS pickup_day, count(*) AS row_count FROM zone_trips GROUP BY ALL"
    assert_same_rows(
        inventory.select(["pickup_day", "row_count"]), query_duckdb(sql, any_base)
    )
    sizes = [
        file.stat().st_size
        for file in Path(outputs.table("zone_trips_by_day")).rglob("*.parquet")
    ]
    assert [
        sum(inventory[name].to_pylist()) for name in ("file_count", "total_bytes")
    ] == [len(sizes), sum(sizes)]


def test_inventory_lists_nested_folders_and_non_parquet_files(spark, tmp_path):
    write_table(spark.range(0, 10, 1, 2), str(tmp_path / "a b" / "c+d"))
    (tmp_path / "note.txt").write_text("hello")
    inventory_df = build_folder_inventory(spark, str(tmp_path))
    assert collect_sorted(inventory_df, "subfolder", "row_count", "file_count") == [
        ("", 0, 1),
        ("a b/c+d", 10, 2),
    ]


def test_inventory_logs_missing_folder_without_raising(spark, tmp_path, caplog):
    assert build_folder_inventory(spark, str(tmp_path / "missing")).isEmpty()
    assert "does not exist" in caplog.text


def test_benchmark_variants_return_same_result_with_different_plans(
    spark, rough_base, outputs
):
    timings = timing.report_timing_comparison(
        spark, rough_base, outputs.base, run_tag="A"
    ).collect()
    assert all(
        row.same_result and row.result_rows and row.seconds > 0 and row.run_tag == "A"
        for row in timings
    )
    operators = {row.variant: row.operators for row in timings}
    expected = {
        "pandas_udf": "ArrowEvalPython",
        "merge": "SortMergeJoin",
        "broadcast": "Broadcast",
        "csv": "text",
    }
    assert all(operator in operators[variant] for variant, operator in expected.items())
    assert spark.read.json(outputs.metrics("report_timings", "A")).count() == len(
        timings
    )


def test_benchmark_flags_variant_with_different_result(spark):
    variants = {"all": lambda: spark.range(5), "shifted": lambda: spark.range(1, 6)}
    timings_df = timing.run_benchmarks(
        spark, [timing.Benchmark("numbers", "start", variants)], "trial", repeats=2
    )
    assert collect_sorted(timings_df, "variant", "same_result") == [
        ("all", True),
        ("shifted", False),
    ]


def test_benchmark_warms_up_all_variants_before_timing(spark):
    calls = []
    variants = {
        name: lambda name=name: calls.append(name) or spark.range(1) for name in "ab"
    }
    timing.run_benchmarks(
        spark, [timing.Benchmark("numbers", "name", variants)], "trial", repeats=2
    )
    assert "".join(calls) == "ababab"


def test_benchmark_join_precedes_aggregation_and_salts_skewed_key(spark, rough_base):
    counts_df = timing.joined_then_counted(
        read_trips(spark, rough_base, COORD), read_lookup(spark, rough_base), "merge"
    )
    above_join, below_join = plan_of(counts_df, "simple").split("SortMergeJoin")
    assert (
        "count(1)" in above_join
        and "count(1)" not in below_join
        and "_salt" in below_join.splitlines()[0]
    )
