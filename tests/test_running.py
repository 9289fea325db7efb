"""Tests for the CLI, the temp views that jobs register for SQL queries, and job output paths."""

import json
import re
import threading
from pathlib import Path
from types import SimpleNamespace

import pytest

from cabledger import cli
from cabledger.catalog import JOBS
from cabledger.plans.demand import hourly
from cabledger.plans.traffic import speed
from cabledger.session import run_concurrently
from cabledger.sources.layouts import ZONE
from cabledger.sources.workspace import get_shared_folder
from tests.compare import assert_same_rows, collect_sorted
from tests.samples import csv_line, trip, write_csv_files, write_input_base


def make_stub_session(master, conf):
    """Return a stub SparkSession with no checkpoint directory set."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cli_writes_and_prints_report_and_records_run(spark, tmp_path, outputs, capsys):
    input_base = write_input_base(
        tmp_path / "in", zone_trips=[trip("2024-06-24 23:30"), trip()]
    )
    options = [
        "--input-base",
        input_base,
        "--output-base",
        outputs.base,
        "--window-number",
        "22",
        "--run-tag",
        "B",
    ]
    cli.main(["window_time_band_summary", *options, "--explain"])
    assert collect_sorted(
        spark.read.parquet(outputs.report("window_time_band_summary"))
    ) == [("Late", 1, 10.0, 2.0, 14.0)]
    [record_path] = Path(outputs.metrics("window_time_band_summary", "B")).glob(
        "*.json"
    )
    assert (
        json.loads(record_path.read_text()).items()
        >= {"window_number": 22, "output_rows": 1}.items()
    )
    cli.main(["inventory", outputs.base])
    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in (
            "== Physical Plan ==",
            "|Late",
            "|reports/window_time_band_summary",
        )
    )


def test_run_job_returns_sorted_report(spark, rough_base, outputs):
    options = ["--input-base", rough_base, "--output-base", outputs.base]
    report_df = cli.run_job(
        spark,
        JOBS["window_sweep"],
        cli.build_parser().parse_args(["window_sweep", *options]),
    )
    assert [row.window_number for row in report_df.take(5)] == [0, 1, 2, 3, 4]


def test_run_job_sorts_large_results(spark, outputs):
    def make_descending_range(spark):
        return spark.range(1_200_000, 0, -1)

    args = cli.build_parser().parse_args(["tip_rates", "--output-base", outputs.base])
    assert [
        row.id for row in cli.run_job(spark, make_descending_range, args).take(3)
    ] == [1, 2, 3]


def test_cli_ingests_single_csv_and_reports_on_selected_days(
    spark, tmp_path, outputs, capsys
):
    pickups = [
        "2024-01-12 06:00",
        *["2024-02-13 07:00"] * 2,
        *["2024-01-14 05:00"] * 3,
        "2024-03-14 08:00",
    ]
    csv_dir = write_csv_files(
        tmp_path,
        {
            "delivery.csv": [
                ZONE.header,
                *(csv_line(trip(pickup)) for pickup in pickups),
            ]
        },
    )
    cli.main(
        [
            "prepare_zone_window",
            "--zone-csv",
            f"{csv_dir}/delivery.csv",
            "--output-base",
            outputs.base,
        ]
    )
    capsys.readouterr()
    options = ["--prepared", "--days", "13", "14", "--top", "2"]
    cli.main(
        [
            "hourly_load_report",
            "--input-base",
            outputs.tables,
            "--output-base",
            outputs.base,
            *options,
        ]
    )
    printed_rows = re.findall(
        r"^\|(\d) +\|(\S+) +\|(\d)", capsys.readouterr().out, re.MULTILINE
    )
    assert printed_rows == [("1", "2024-01-14", "5"), ("2", "2024-02-13", "7")]


def test_cli_rejects_unsupported_job_option():
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(
            ["tip_rates", "--input-base", "a", "--output-base", "b", "--hours", "1"]
        )


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


def test_custom_sql_can_query_valid_trips_view(spark, tmp_path):
    input_base = write_input_base(tmp_path, zone_trips=[trip(), trip(total_amount=0.0)])
    actual_df = hourly.busiest_hours_sql(
        spark, input_base, "SELECT weekday, count(*) FROM valid_trips GROUP BY ALL"
    )
    assert collect_sorted(actual_df) == [("Fri", 1)]


def test_reports_write_side_outputs_and_register_views(spark, rough_base):
    hourly.hourly_load_report(spark, rough_base)
    speed.speed_report(spark, rough_base)
    for name in ("window_time_bands", "slowest_trips", "fastest_trips"):
        assert f"/{name}/" in spark.table(name).inputFiles()[0]
    assert_same_rows(
        spark.table("window_time_bands"),
        hourly.compute_load_by_time_band(spark.table("window_trips")),
    )
    assert_same_rows(
        spark.table("slowest_trips"), speed.slowest_trips(spark, rough_base)
    )
    assert_same_rows(
        spark.table("fastest_trips"), speed.fastest_trips(spark, rough_base)
    )


def test_side_outputs_are_written_under_output_base(spark, rough_base, outputs):
    speed.speed_report(spark, rough_base, outputs.base)
    written_df = spark.read.parquet(outputs.report("speed", "fastest_trips"))
    assert_same_rows(written_df, speed.fastest_trips(spark, rough_base))


def test_cluster_requires_shared_checkpoint_dir():
    assert (
        get_shared_folder(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session("yarn", {}))


@pytest.mark.parametrize("run_tag", ["", "..", "../tables", "a/b", "*"])
def test_run_tag_rejects_unsafe_paths(outputs, run_tag):
    with pytest.raises(ValueError, match="plain folder name"):
        outputs.metrics("job", run_tag)


def test_actions_run_concurrently_and_return_results_in_order(spark):
    barrier = threading.Barrier(2, timeout=30)

    def count_rows(size):
        barrier.wait()
        return spark.range(size).count()

    assert run_concurrently(spark, lambda: count_rows(3), lambda: count_rows(5)) == [
        3,
        5,
    ]
