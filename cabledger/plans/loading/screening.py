"""Validation of source CSV files and quarantining of malformed lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    row_number,
    struct,
    when,
)

from cabledger.functions.csv_text import field_count, is_blank, is_header
from cabledger.functions.stats import percent
from cabledger.operators.frames import (
    union_by_name,
    union_years,
    with_column_evaluated_once,
)
from cabledger.operators.joins import skew_safe_join
from cabledger.sources.csv_files import (
    LINE_POSITION_COLUMNS,
    CsvFiles,
    is_data_line,
    is_first_line,
    with_csv_fields,
    open_csv,
    with_line_numbers,
)
from cabledger.sources.csv_trips import build_typed_columns, exclude_skipped_files
from cabledger.sources.layouts import COORD, ZONE, Layout
from cabledger.sources.tables import ACCEPTED, QUARANTINED, write_table
from cabledger.sources.workspace import Outputs

# Status of a file's first line or a blank line. Only the position of these lines is retained.
SKIPPED = "skipped"


def audit_files(files: CsvFiles, layout: Layout) -> DataFrame:
    """Check each file's header against ``layout`` and count its blank, data, short and long lines."""
    field_count_expr = (
        when(is_first_line(), None)
        .when(is_blank("raw_line"), 0)
        .otherwise(field_count("raw_line"))
    )
    num_fields = col("fields")
    num_columns = len(layout.columns)
    lines = files.placed_lines().withColumn("fields", field_count_expr)
    return lines.groupBy(lit(layout.name).alias("layout"), "file_name").agg(
        bool_or(is_first_line() & is_header("raw_line", layout.header)).alias(
            "header_ok"
        ),
        count_if(num_fields == 0).alias("blank_lines"),
        count_if(num_fields > 0).alias("data_lines"),
        count_if(num_fields.between(1, num_columns - 1)).alias("short_lines"),
        count_if(num_fields > num_columns).alias("long_lines"),
    )


def validate_lines(files: CsvFiles, layout: Layout) -> DataFrame:
    """Return each line's position and ``status``, with typed columns if accepted or raw text if quarantined.

    Quarantined lines have a ``reason``. For parse failures, ``bad_column`` names the first unparseable column.
    """
    bad_header_files = files.misfit_files(layout.header).withColumn("misfit", lit(True))
    lines = skew_safe_join(
        files.placed_lines(), bad_header_files, ["file_name"], "left"
    )
    reason = (
        when(~is_data_line(), SKIPPED)
        .when(col("misfit"), "bad_header")
        .when(col("field_count") < len(layout.columns), "too_few_fields")
        .when(col("field_count") > len(layout.columns), "too_many_fields")
        .when(isnotnull("unreadable"), "bad_value")
    )
    parsed_lines = _with_parsed_record(
        with_csv_fields(lines, layout.columns), layout
    ).withColumns(
        {
            "field_count": field_count("raw_line"),
            "unreadable": _first_unparseable_column(layout),
        }
    )
    return parsed_lines.withColumn("reason", reason).selectExpr(
        *LINE_POSITION_COLUMNS,
        f"CASE WHEN reason IS NULL THEN '{ACCEPTED}' WHEN reason = '{SKIPPED}' THEN reason"
        f" ELSE '{QUARANTINED}' END AS status",
        "reason",
        "if(reason = 'bad_value', unreadable, NULL) AS bad_column",
        f"if(reason != '{SKIPPED}', raw_line, NULL) AS raw_line",
        *(
            f"if(reason IS NULL, record.{name}, NULL) AS {name}"
            for name in layout.columns
        ),
    )


def count_null_causes(files: CsvFiles, layout: Layout) -> DataFrame:
    """Count each column's missing, empty and unparseable fields in the loaded lines, ranked by most nulls.

    Lines are pre-aggregated by null pattern (two bitmasks and a field count), which has low cardinality.
    """

    def build_null_mask(prefix: str) -> Column:
        return expr(
            " + ".join(
                f"if({prefix}{name} IS NULL, {1 << index}, 0)"
                for index, name in enumerate(layout.columns)
            )
        )

    def build_count_sql(condition: str) -> str:
        return f"zeroifnull(sum(lines) FILTER (WHERE {condition}))"

    raw_fields = exclude_skipped_files(
        files.fields(layout.columns), files.misfit_files(layout.header), layout
    )
    num_columns = len(layout.columns)
    num_fields = when(
        isnull(layout.columns[-1]), least(field_count("raw_line"), lit(num_columns))
    ).otherwise(num_columns)
    null_patterns = _with_parsed_record(raw_fields, layout).groupBy(
        num_fields.alias("length"),
        build_null_mask("").alias("no_text"),
        build_null_mask("record.").alias("no_value"),
    )
    cause_structs = (f"""struct(
            {index} AS column_no, '{name}' AS column_name, {build_count_sql("true")} AS row_count,
            {build_count_sql(f"length <= {index}")} AS missing_count,
            {build_count_sql(f"length > {index} AND getbit(no_text, {index}) = 1")} AS empty_count,
            {build_count_sql(f"getbit(no_value - no_text, {index}) = 1")} AS unreadable_count
        )""" for index, name in enumerate(layout.columns))
    column_stats = null_patterns.agg(count("*").alias("lines")).selectExpr(
        f"inline(array({', '.join(cause_structs)}))"
    )
    null_count = expr("missing_count + empty_count + unreadable_count")
    rank = row_number().over(Window.orderBy(null_count.desc(), "column_no"))
    return column_stats.select(
        rank.alias("place"), "*", percent(null_count, "row_count").alias("null_pct")
    ).drop("column_no")


def _with_parsed_record(raw_fields: DataFrame, layout: Layout) -> DataFrame:
    """Add a ``record`` struct of the typed values parsed from the string columns."""
    record = struct(
        *(value.alias(name) for name, value in build_typed_columns(layout).items())
    )
    return with_column_evaluated_once(raw_fields, "record", record)


def _first_unparseable_column(layout: Layout) -> Column:
    """Return the name of the first column that is null in ``record`` but has non-null raw text."""
    when_clauses = (
        f"WHEN record.{name} IS NULL AND {name} IS NOT NULL THEN '{name}'"
        for name in layout.columns
    )
    return expr(f"CASE {' '.join(when_clauses)} END")


def csv_file_audit(
    spark: SparkSession,
    input_base: str,
    coord_csv: Sequence[str] = (),
    zone_csv: Sequence[str] = (),
) -> DataFrame:
    """Check the header and field counts of every source file before loading."""
    sources = ((COORD, coord_csv), (ZONE, zone_csv))
    return union_by_name(
        audit_files(open_csv(spark, input_base, layout.name, paths), layout)
        for layout, paths in sources
    )


def csv_null_causes(
    spark: SparkSession,
    input_base: str,
    coord_csv: Sequence[str] = (),
    zone_csv: Sequence[str] = (),
) -> DataFrame:
    """Rank each year's columns by descending null rate after loading, with a breakdown by cause.

    Empty fields suggest a problem with the taxi meters; truncated or unparseable ones suggest file corruption.
    """
    causes_by_year = {
        layout.year: count_null_causes(
            open_csv(spark, input_base, layout.name, paths), layout
        )
        for layout, paths in ((COORD, coord_csv), (ZONE, zone_csv))
    }
    return union_years(causes_by_year).orderBy("data_year", "place")


def csv_quarantine(
    spark: SparkSession,
    input_base: str,
    output_base: str | None = None,
    zone_csv: Sequence[str] = (),
) -> DataFrame:
    """Load valid records from the 2024 CSV files, then quarantine and return the malformed lines.

    The files are read once. Typed records are written to ``screened/zone_lines/status=accepted``, and
    malformed lines to ``quarantine/zone_lines`` with their line numbers.
    """
    outputs = Outputs.under(spark, output_base)
    validated_lines = validate_lines(
        open_csv(spark, input_base, ZONE.name, zone_csv), ZONE
    )
    stored_lines = write_table(
        validated_lines, outputs.screened("zone_lines"), partition_by=["status"]
    )
    malformed_lines = stored_lines.filter(col("status") == QUARANTINED).drop(
        "status", *ZONE.columns
    )
    return write_table(
        with_line_numbers(malformed_lines, stored_lines),
        outputs.quarantine("zone_lines"),
    )
