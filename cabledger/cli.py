"""Command-line interface: run a job, write its result and show the first rows."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cabledger.catalog import JOBS, REPORTING_JOBS, PRESORTED_JOBS, Job
from cabledger.operators.joins import JOIN_STRATEGIES
from cabledger.session import get_or_create_session
from cabledger.settings import DEFAULT_RUN_TAG, DEFAULT_WINDOW_NUMBER
from cabledger.sources.inventory import build_folder_inventory
from cabledger.sources.revisable import RevisableTable
from cabledger.sources.run_records import RunLog, Stopwatch
from cabledger.sources.tables import write_table
from cabledger.sources.workspace import Outputs
from cabledger.streaming.runner import Pace

# Maps each job-specific parameter to its CLI flag and argparse options.
_JOB_OPTIONS = {
    "window_number": (
        "--window-number",
        {"type": int, "help": "selects the hours and days under study"},
    ),
    "hours": (
        "--hours",
        {"type": int, "nargs": "+", "help": "pickup hours to report on"},
    ),
    "days": (
        "--days",
        {"type": int, "nargs": "+", "help": "days of the month to report on"},
    ),
    "k": ("--top", {"type": int, "help": "how many places to list"}),
    "prepared": (
        "--prepared",
        {
            "action": "store_true",
            "help": "read the prepared windows, not the whole years",
        },
    ),
    "coord_csv": (
        "--coord-csv",
        {"nargs": "+", "metavar": "PATH", "help": "2015 CSV files or folders to read"},
    ),
    "zone_csv": (
        "--zone-csv",
        {"nargs": "+", "metavar": "PATH", "help": "2024 CSV files or folders to read"},
    ),
    "lookup_csv": (
        "--lookup-csv",
        {"nargs": 1, "metavar": "PATH", "help": "the lookup's CSV file"},
    ),
    "join_strategy": (
        "--join-strategy",
        {"choices": JOIN_STRATEGIES, "help": "how to join the lookup"},
    ),
    "archive_folder": (
        "--archive",
        {"metavar": "FOLDER", "help": "the trip archive, if not under the output base"},
    ),
    "target_bytes": (
        "--target-bytes",
        {"type": int, "help": "the wanted size of a file"},
    ),
    "question": ("--question", {"help": "SQL text over the view valid_trips"}),
    "repeats": ("--repeats", {"type": int, "help": "how often to time each variant"}),
    "pace": (
        "--every",
        {"type": Pace, "metavar": "INTERVAL", "help": "keep running, e.g. '5 minutes'"},
    ),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cabledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, job in sorted(JOBS.items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--input-base",
            default=".",
            help="folder of the input tables and CSV folders",
        )
        subparser.add_argument(
            "--output-base",
            required=True,
            help="folder for tables, reports and metrics",
        )
        subparser.add_argument(
            "--run-tag", default=DEFAULT_RUN_TAG, help="keeps this run's metrics apart"
        )
        subparser.add_argument(
            "--explain",
            action="store_true",
            help="print the physical plan of the result",
        )
        for parameter in inspect.signature(job).parameters.keys() & _JOB_OPTIONS.keys():
            flag, options = _JOB_OPTIONS[parameter]
            subparser.add_argument(
                flag, dest=parameter, default=argparse.SUPPRESS, **options
            )
    inventory_parser = subparsers.add_parser(
        "inventory", help="List the subfolders, files, bytes and rows under a folder."
    )
    inventory_parser.add_argument("folder")
    for subparser in subparsers.choices.values():
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many rows to print",
        )
    superseded_parser = subparsers.add_parser(
        "superseded", help="List the folders of a revisable table that may be deleted."
    )
    superseded_parser.add_argument("folder")
    return parser


def run_job(spark: SparkSession, job: Job, args: argparse.Namespace) -> DataFrame:
    """Run ``job``, write its result to ``reports/<job>`` unless it writes its own output, and log the run.

    Unless the job is presorted, the result is sorted by all columns, key columns first. Showing the
    first rows runs as a top-k query, so it takes a single scan regardless of size.
    """
    output_paths, params = Outputs(args.output_base), vars(args)
    run_log = RunLog(
        spark,
        output_paths,
        params.get("window_number", DEFAULT_WINDOW_NUMBER),
        args.run_tag,
    )
    stopwatch = Stopwatch()
    result_df = job(
        spark,
        **{
            name: params[name]
            for name in inspect.signature(job).parameters
            if name in params
        },
    )
    if args.explain:
        result_df.explain("formatted")
    if job in REPORTING_JOBS:
        result_df = write_table(result_df, output_paths.report(job.__name__))
    elapsed_seconds = stopwatch.seconds
    output_rows = result_df.count()
    run_log.record(job.__name__, elapsed_seconds, output_rows=output_rows)
    return (
        result_df
        if job in PRESORTED_JOBS
        else result_df.orderBy(*range(1, len(result_df.columns) + 1))
    )


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cabledger").setLevel(logging.INFO)
    spark = get_or_create_session(f"cabledger {args.command}")
    if args.command == "superseded":
        for folder in RevisableTable(spark, args.folder, StructType()).superseded():
            print(folder)
    elif args.command == "inventory":
        build_folder_inventory(spark, args.folder).orderBy("subfolder").show(
            args.show, truncate=False
        )
    else:
        run_job(spark, JOBS[args.command], args).show(args.show, truncate=False)
