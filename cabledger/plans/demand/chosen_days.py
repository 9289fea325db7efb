"""Build an hourly report for selected days from CSV files, in two stages that can also run independently."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cabledger.plans.demand.hourly import hourly_load_report
from cabledger.plans.loading.windows import prepare_zone_window
from cabledger.settings import DEFAULT_WINDOW_NUMBER
from cabledger.sources.workspace import Outputs

REPORT_DAYS = (11, 12, 13)


def csv_to_chosen_days_report(
    spark: SparkSession,
    input_base: str,
    output_base: str | None = None,
    zone_csv: Sequence[str] = (),
    window_number: int = DEFAULT_WINDOW_NUMBER,
    days: Sequence[int] = REPORT_DAYS,
    hours: Sequence[int] = range(24),
    k: int = 10,
) -> DataFrame:
    """Load a window of the 2024 CSV files into a table, then report its busiest hours on the selected days.

    Days and hours outside the window have no trips. To query another selection without the CSV files,
    run ``hourly_load_report`` with ``prepared=True`` on the output base's ``tables`` path.
    """
    output_paths = Outputs.under(spark, output_base)
    prepare_zone_window(spark, input_base, output_paths.base, window_number, zone_csv)
    return hourly_load_report(
        spark,
        output_paths.tables,
        output_paths.base,
        days=days,
        hours=hours,
        k=k,
        prepared=True,
    )
