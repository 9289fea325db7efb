"""Loading and diffing of new versions of the manually maintained zone lookup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, lit, when

from cabledger.operators.zones import count_trips_by, zone_labels
from cabledger.sources.layouts import ZONE
from cabledger.sources.lookup import read_lookup, read_lookup_csv
from cabledger.sources.tables import read_trips, write_parquet
from cabledger.sources.workspace import Outputs, checkpointed


def validate_lookup(entries: DataFrame) -> DataFrame:
    """Add a ``status`` to each parsed lookup line: "ok", "repeated" (duplicate of an earlier id) or "bad_id"."""
    first_lines = entries.groupBy("locationid").agg(
        F.min("line_no").alias("first_line")
    )
    status = (
        when(isnull("locationid"), "bad_id")
        .when(expr("line_no > first_line"), "repeated")
        .otherwise("ok")
    )
    return entries.join(first_lines, "locationid", "left").select(
        *entries.columns, status.alias("status")
    )


def find_changed_zones(
    old_lookup: DataFrame, new_lookup: DataFrame, trips: DataFrame
) -> DataFrame:
    """Diff two lookups and return the "new", "gone" or "renamed" zone ids with their pickup counts."""
    old_labels, new_labels = (
        zone_labels(lookup, "locationid", f"{version}_name").withColumn(
            f"in_{version}", lit(True)
        )
        for version, lookup in (("old", old_lookup), ("new", new_lookup))
    )
    change_type = (
        when(isnull("in_old"), "new")
        .when(isnull("in_new"), "gone")
        .when(expr("old_name IS DISTINCT FROM new_name"), "renamed")
    )
    changes = (
        old_labels.join(new_labels, "locationid", "full")
        .withColumn("change", change_type)
        .filter("change IS NOT NULL")
    )
    pickup_counts = count_trips_by(trips, "pulocationid").withColumnRenamed(
        "pulocationid", "locationid"
    )
    return changes.join(pickup_counts, "locationid", "left").selectExpr(
        "locationid", "change", "old_name", "new_name", "zeroifnull(trips) AS pickups"
    )


def zone_lookup_load(
    spark: SparkSession,
    input_base: str,
    output_base: str | None = None,
    lookup_csv: Sequence[str] = (),
) -> DataFrame:
    """Load the lookup CSV into a table deduplicated by zone id, and return each line's validation status."""
    outputs = Outputs.under(spark, output_base)
    entries = checkpointed(
        validate_lookup(read_lookup_csv(spark, input_base, lookup_csv))
    )
    write_parquet(
        entries.filter("status = 'ok'").drop("line_no", "status"),
        outputs.table("zone_lookup"),
    )
    write_parquet(entries.filter("status != 'ok'"), outputs.quarantine("lookup_lines"))
    return entries


def zone_lookup_changes(
    spark: SparkSession, input_base: str, lookup_csv: Sequence[str] = ()
) -> DataFrame:
    """Diff the lookup CSV against the stored lookup and count the 2024 pickups affected by each change."""
    new_lookup = validate_lookup(read_lookup_csv(spark, input_base, lookup_csv)).filter(
        "status = 'ok'"
    )
    return find_changed_zones(
        read_lookup(spark, input_base), new_lookup, read_trips(spark, input_base, ZONE)
    )
