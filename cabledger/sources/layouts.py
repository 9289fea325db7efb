"""Schemas for the two trip record layouts and the zone lookup."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
ROUTE_KEYS = ("pulocationid", "dolocationid")
COORDINATES = (
    "pickup_latitude",
    "pickup_longitude",
    "dropoff_latitude",
    "dropoff_longitude",
)
CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
)


@dataclass(frozen=True)
class Layout:
    """The schema for one generation of taxi meters, in file column order, and the year it covers.

    A window always filters the year's trips by pickup hour, and also by pickup day if ``windowed_by_day`` is set.
    """

    name: str
    year: int
    schema: StructType
    windowed_by_day: bool = False

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def header(self) -> str:
        return ",".join(self.columns)

    @property
    def table(self) -> str:
        return f"{self.name}_trips"

    @property
    def window_table(self) -> str:
        return f"{self.name}_window"

    @property
    def window_keys(self) -> tuple[str, ...]:
        """The derived columns that a window filters on for this layout."""
        return (
            ("pickup_hour", "pickup_day") if self.windowed_by_day else ("pickup_hour",)
        )


def _build_schema(types: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_METER_FIELDS = {
    "vendorid": LongType(),
    PICKUP: TimestampNTZType(),
    DROPOFF: TimestampNTZType(),
    "passenger_count": IntegerType(),
    "trip_distance": DoubleType(),
}
_TARIFF_FIELDS = {"ratecodeid": LongType(), "store_and_fwd_flag": StringType()}
_ZONE_FIELDS = {"pulocationid": LongType(), "dolocationid": LongType()}
_PICKUP_POINT_FIELDS = {
    "pickup_longitude": DoubleType(),
    "pickup_latitude": DoubleType(),
}
_DROPOFF_POINT_FIELDS = {
    "dropoff_longitude": DoubleType(),
    "dropoff_latitude": DoubleType(),
}
_BILLING_FIELDS = {"payment_type": IntegerType()} | dict.fromkeys(
    (*CHARGES, "total_amount"), DoubleType()
)

COORD = Layout(
    "coord",
    2015,
    _build_schema(
        _METER_FIELDS
        | _PICKUP_POINT_FIELDS
        | _TARIFF_FIELDS
        | _DROPOFF_POINT_FIELDS
        | _BILLING_FIELDS
    ),
)
ZONE = Layout(
    "zone",
    2024,
    _build_schema(_METER_FIELDS | _TARIFF_FIELDS | _ZONE_FIELDS | _BILLING_FIELDS),
    windowed_by_day=True,
)
LAYOUTS = (COORD, ZONE)

LATE_TRIP_SCHEMA = _build_schema(
    _METER_FIELDS
    | _TARIFF_FIELDS
    | _ZONE_FIELDS
    | _BILLING_FIELDS
    | {"received_at": TimestampNTZType()}
)
LOOKUP_SCHEMA = _build_schema(
    {"locationid": LongType()}
    | dict.fromkeys(("borough", "zone", "service_zone"), StringType())
)
