"""Which rides could share a cab, because another starts and ends nearby at about the same time."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    first,
    floor,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from cabledger.functions.clock import epoch_seconds
from cabledger.functions.geo import EARTH_RADIUS_KM, grid_cell, haversine_km
from cabledger.operators.frames import union_by_name
from cabledger.operators.joins import skew_safe_join, with_join_hint
from cabledger.operators.trips import measurable_trips
from cabledger.settings import CITY_BOUNDS, BoundingBox
from cabledger.sources.layouts import COORD, COORDINATES, DROPOFF, PICKUP
from cabledger.sources.tables import read_trips
from cabledger.sources.workspace import checkpointed

_RIDE_COLUMNS = ("began", "ended", *COORDINATES, "pickup_hour")
# A block is this many reaches wide, so a ride's surroundings touch 1.5 blocks along each axis on average.
_BLOCK_WIDTH_IN_RADII = 4
# Covers rounding, and the curvature that a flat grid ignores.
_SAFETY_FACTOR = 1.01
# A task sorts five copies of a ride on average, so this many come to about 25 MB. A period with more is busy.
_RIDES_PER_TASK = 50_000


@dataclass(frozen=True)
class PoolingThresholds:
    """How far apart the pickup times, pickup points and dropoff points of two partners may be."""

    seconds: int = 600
    pickup_km: float = 0.5
    dropoff_km: float = 1.0

    def reaches(self, latitude: float) -> dict[str, float]:
        """The limits along each coordinate, in degrees at this ``latitude``."""
        pickup, dropoff = (
            math.degrees(km / EARTH_RADIUS_KM)
            for km in (self.pickup_km, self.dropoff_km)
        )
        shrink = math.cos(math.radians(latitude))
        return dict(
            zip(COORDINATES, (pickup, pickup / shrink, dropoff, dropoff / shrink))
        )

    def longest_reaches(self, box: BoundingBox) -> dict[str, float]:
        """Along each coordinate and in time, a distance that no two partners in ``box`` exceed."""
        reaches = self.reaches(max(abs(box.south), abs(box.north)))
        return {axis: reach * _SAFETY_FACTOR for axis, reach in reaches.items()} | {
            "began": self.seconds + 1
        }

    def cell_sides(self, box: BoundingBox) -> dict[str, float]:
        """The sides of a cell so small that, anywhere in ``box``, any two rides in it are partners."""
        reaches = self.reaches(min(max(box.south, 0), box.north))
        return {
            axis: reach / math.sqrt(2) / _SAFETY_FACTOR
            for axis, reach in reaches.items()
        } | {"began": self.seconds + 1}


def shareable_rides(
    trips: DataFrame,
    limits: PoolingThresholds = PoolingThresholds(),
    box: BoundingBox = CITY_BOUNDS,
) -> DataFrame:
    """Per pickup cell and hour: the distinct rides, and those that have a partner.

    Partners are never listed, as a busy rank has countless pairs of them. Time and both ends are cut
    into cells so small that any two rides in one are partners, which settles every crowd by a count.
    Only rides alone in their cell search the blocks around them. A block has a fixed number of
    cells, so a ride meets a bounded number of searchers however dense the trips become.

    A period is the span of time that a block covers. The rides in reach of an ordinary period go to one
    task, and are cut into cells and blocks only there. Those of a busy one are dealt out by cell and by block.
    """
    seconds = {"began": epoch_seconds(PICKUP), "ended": epoch_seconds(DROPOFF)}
    timed = measurable_trips(trips, box=box).withColumns(seconds)
    rides = checkpointed(timed.select(*_RIDE_COLUMNS).distinct())
    reach = limits.longest_reaches(box)["began"]
    own_period = _block_index("began", reach)
    periods_around = _nearby_block_indices("began", reach)
    by_period = rides.withColumn("period", explode(periods_around))
    busy, tasks = _plan_skewed_periods(by_period)

    # Every ride counts as shareable, and those without a partner are taken off.
    unpartnered = _without_partner(
        by_period.filter(~col("period").isin(busy)), tasks, limits, box
    )
    tallies = [(rides, 1, 1), (unpartnered, 0, -1)]
    if busy:
        # Here all that are alone in their cell are taken off, and those that find a partner put back.
        alone = checkpointed(
            _filter_alone_in_cell(rides.filter(own_period.isin(busy)), limits, box)
        )
        nearby = rides.filter(exists(periods_around, lambda period: period.isin(busy)))
        tallies += [
            (alone, 0, -1),
            (_filter_matched_rides(alone, nearby, limits, box), 0, 1),
        ]
    counted = union_by_name(
        rows.selectExpr("*", f"{ride} AS ride", f"{shareable} AS shareable")
        for rows, ride, shareable in tallies
    )
    place = (
        grid_cell("pickup_latitude").alias("cell_lat"),
        grid_cell("pickup_longitude").alias("cell_lon"),
    )
    return counted.groupBy(*place, "pickup_hour").agg(
        F.sum("ride").alias("rides"),
        F.sum("shareable").alias("shareable_rides"),
        (F.sum("shareable") / F.sum("ride")).alias("shareable_share"),
    )


def _plan_skewed_periods(by_period: DataFrame) -> tuple[list[int], int]:
    """The periods with more rides in reach than one task should hold, and the number of tasks that the others need."""
    sizes = by_period.groupBy("period").agg(count("*").alias("rides"))
    is_busy = col("rides") > _RIDES_PER_TASK
    busy, ordinary_rides = sizes.agg(
        collect_list(when(is_busy, col("period"))),
        zeroifnull(F.sum(when(~is_busy, col("rides")))),
    ).first()
    configured = int(by_period.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return busy, max(configured, math.ceil(ordinary_rides / _RIDES_PER_TASK))


def _without_partner(
    by_period: DataFrame, tasks: int, limits: PoolingThresholds, box: BoundingBox
) -> DataFrame:
    """Of the rides in reach of each ``period``, those that began in it and have no partner.

    One shuffle serves the count per cell and both sides of the search.
    """
    reaches = limits.longest_reaches(box)
    is_own = col("period") == _block_index("began", reaches.pop("began"))
    # Taking turns spreads the rush hours more evenly than a hash. Were the number nullable,
    # Spark would filter one side of the join for nulls, and so shuffle each side separately.
    task = zeroifnull(pmod("period", lit(tasks))).cast("int")
    dealt = by_period.withColumn("task", task).repartitionById(tasks, "task")

    own_block = xxhash64(
        "period", *(_block_index(axis, reach) for axis, reach in reaches.items())
    )
    in_cell = count("*").over(
        Window.partitionBy("block", "task", *_cell_keys(limits, box))
    )
    placed = dealt.withColumn("block", own_block).withColumn("rides", in_cell)
    searchers = placed.filter(is_own & (col("rides") == 1))
    others = _explode_to_nearby_blocks(dealt, reaches, ["period"])
    others = with_join_hint(
        others.toDF(*(f"other_{name}" for name in others.columns)), "merge"
    )
    meet = expr("block = other_block AND task = other_task")
    return searchers.join(others, meet & _is_pooling_match(limits), "left_anti").select(
        *_RIDE_COLUMNS
    )


def _filter_alone_in_cell(
    rides: DataFrame, limits: PoolingThresholds, box: BoundingBox
) -> DataFrame:
    """Those of ``rides`` whose cell holds no other. Unlike a window, an aggregate brings no crowd to one task."""
    any_ride = (first(name).alias(name) for name in _RIDE_COLUMNS)
    cells = rides.groupBy(*_cell_keys(limits, box)).agg(
        count("*").alias("rides"), *any_ride
    )
    return cells.filter("rides = 1").select(*_RIDE_COLUMNS)


def _filter_matched_rides(
    searchers: DataFrame, rides: DataFrame, limits: PoolingThresholds, box: BoundingBox
) -> DataFrame:
    """Those of ``searchers`` that have a partner among ``rides``, however many share a period or a block."""
    reaches = limits.longest_reaches(box)
    own_block = xxhash64(
        *(_block_index(axis, reach) for axis, reach in reaches.items())
    )
    others = rides.select(
        *(col(name).alias(f"other_{name}") for name in _RIDE_COLUMNS),
        own_block.alias("block"),
    )
    met = skew_safe_join(
        others, _explode_to_nearby_blocks(searchers, reaches), ["block"]
    )
    return met.filter(_is_pooling_match(limits)).select(*_RIDE_COLUMNS).distinct()


def _explode_to_nearby_blocks(
    rides: DataFrame, reaches: dict[str, float], within: Sequence[str] = ()
) -> DataFrame:
    """A copy of each ride for every ``block`` in its reach. The columns ``within`` also tell blocks apart."""
    for axis, reach in reaches.items():
        rides = rides.withColumn(
            f"{axis}_block", explode(_nearby_block_indices(axis, reach))
        )
    blocks = [f"{axis}_block" for axis in reaches]
    return rides.withColumn("block", xxhash64(*within, *blocks)).drop(*blocks)


def _cell_keys(limits: PoolingThresholds, box: BoundingBox) -> list[Column]:
    return [floor(col(axis) / side) for axis, side in limits.cell_sides(box).items()]


def _block_index(axis: str, reach: float) -> Column:
    return floor(col(axis) / (reach * _BLOCK_WIDTH_IN_RADII))


def _nearby_block_indices(axis: str, reach: float) -> Column:
    width = reach * _BLOCK_WIDTH_IN_RADII
    return sequence(
        floor((col(axis) - reach) / width), floor((col(axis) + reach) / width)
    )


def _is_pooling_match(limits: PoolingThresholds) -> Column:
    def km_apart(end: str) -> Column:
        names = (
            f"{side}{end}_{axis}"
            for side in ("", "other_")
            for axis in ("latitude", "longitude")
        )
        return haversine_km(*map(col, names))

    is_same_ride = expr(
        " AND ".join(f"{name} = other_{name}" for name in _RIDE_COLUMNS)
    )
    in_time = expr(f"abs(began - other_began) <= {limits.seconds}")
    is_near = (km_apart("pickup") <= limits.pickup_km) & (
        km_apart("dropoff") <= limits.dropoff_km
    )
    return ~is_same_ride & in_time & is_near


def shared_ride_potential(spark: SparkSession, input_base: str) -> DataFrame:
    """Where and when the rides of 2015 could be pooled.

    A partner starts within ten minutes and 500 m of a ride, and ends within 1 km of its end.
    """
    return shareable_rides(read_trips(spark, input_base, COORD))
