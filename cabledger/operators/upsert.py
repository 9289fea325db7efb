"""Upsert late-arriving and corrected trips into existing data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from cabledger.operators.joins import skew_safe_join
from cabledger.sources.layouts import DROPOFF, PICKUP, ROUTE_KEYS, ZONE
from cabledger.sources.workspace import checkpointed

# Trips have no ID, so these columns and the refund flag form the natural key.
TRIP_IDENTITY = ("vendorid", PICKUP, DROPOFF, *ROUTE_KEYS)
# Pickup time comes first because a sort only compares the full key when the first column ties.
TRIP_KEY = (PICKUP, DROPOFF, *ROUTE_KEYS, "vendorid", "is_refund")


def with_trip_key(trips: DataFrame) -> DataFrame:
    """Add the ``is_refund`` column required by ``TRIP_KEY``. It is false when the total is null."""
    return trips.withColumn("is_refund", expr("(total_amount < 0) IS TRUE"))


def with_null_received_at(trips: DataFrame) -> DataFrame:
    """Add a null ``received_at``, which marks rows that have never been upserted."""
    return trips.withColumn("received_at", lit(None).cast("timestamp_ntz"))


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest row per ``TRIP_KEY`` by ``received_at``, breaking ties by the greatest non-key values.

    Uses an aggregation instead of a window so a trip's versions need not all be shuffled to one task.
    """
    version = struct(
        "received_at", *(column for column in ZONE.columns if column not in TRIP_KEY)
    )
    latest = (
        with_trip_key(versions).groupBy(*TRIP_KEY).agg(F.max(version).alias("newest"))
    )
    return latest.select(*TRIP_KEY, "newest.*")


def upsert_trips(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest version of each trip in ``updates``, replacing all existing rows with its key.

    Both inputs have the zone layout plus ``received_at``. Previously upserted rows are deduplicated
    together with the updates, so the operation is idempotent and independent of batch order.
    """
    columns = [*ZONE.columns, "received_at"]
    existing = existing.select(*columns)
    updates = updates.select(*columns)
    latest_versions = checkpointed(
        get_latest_versions(updates.union(existing.filter("received_at IS NOT NULL")))
    )
    originals = with_trip_key(existing.filter("received_at IS NULL"))
    unchanged = skew_safe_join(
        originals, latest_versions.select(*TRIP_KEY), TRIP_KEY, "left_anti"
    )
    return unchanged.select(*columns).union(latest_versions.select(*columns))
