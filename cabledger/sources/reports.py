"""Publish groups of related reports."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cabledger.session import run_concurrently
from cabledger.sources.tables import write_table
from cabledger.sources.workspace import Outputs


def deliver(
    spark: SparkSession,
    reports: Mapping[str, DataFrame],
    subject: str,
    outputs: Outputs,
) -> dict[str, DataFrame]:
    """Write each report to ``reports/<subject>/<name>`` and register it as a temp view with the same name.

    Return the reports by name, each sorted by its first column. They are expected to have only a few rows.
    """
    writes = (
        partial(write_table, report_df, outputs.report(subject, name))
        for name, report_df in reports.items()
    )
    published_reports = {}
    for name, stored_df in zip(reports, run_concurrently(spark, *writes)):
        published_reports[name] = stored_df.coalesce(1).orderBy(stored_df.columns[0])
        published_reports[name].createOrReplaceTempView(name)
    return published_reports
