"""Shared job parameters and their defaults."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

DEFAULT_WINDOW_NUMBER = 245
DEFAULT_RUN_TAG = "default"

# Window numbers that are equal modulo this value select the same hours and days.
WINDOW_CYCLE = math.lcm(24, 26)

# Default pickup hours for the speed reports.
MIDDAY_HOURS = (11, 12, 13)

# Detour ratios are not meaningful at or below this straight-line distance.
MIN_STRAIGHT_KM = 0.2


@dataclass(frozen=True)
class TripWindow:
    """The hours of the day and days of the month to analyse, and the top-k limit for rankings."""

    hours: tuple[int, ...]
    days: tuple[int, ...]
    top_k: int = 10

    @classmethod
    def from_number(
        cls, window_number: int, hour_count: int = 4, day_count: int = 3
    ) -> TripWindow:
        """Derive a window deterministically from ``window_number``, so every stage of a run uses the same one.

        Hours wrap past midnight. Days start on the 26th at the latest, so three days fit in any month.
        """
        return cls(
            hours=tuple((window_number + offset) % 24 for offset in range(hour_count)),
            days=tuple(window_number % 26 + 1 + offset for offset in range(day_count)),
            top_k=window_number % 11 + 10,
        )

    def choosing(
        self, days: Sequence[int] | None, hours: Sequence[int] | None
    ) -> TripWindow:
        """Return a copy with ``days`` or ``hours`` overridden. None keeps the current value."""
        overrides = {"days": days, "hours": hours}
        return replace(
            self,
            **{
                name: tuple(values)
                for name, values in overrides.items()
                if values is not None
            },
        )


@dataclass(frozen=True)
class BoundingBox:
    """Inclusive latitude and longitude bounds, in degrees."""

    south: float
    north: float
    west: float
    east: float


@dataclass(frozen=True)
class CongestionRule:
    """A trip is congested if it is slower than ``below_kmh`` over at least ``min_km``."""

    below_kmh: float
    min_km: float


CITY_BOUNDS = BoundingBox(south=40.50, north=40.95, west=-74.25, east=-73.70)
CONGESTION_RULE = CongestionRule(below_kmh=10.0, min_km=1.0)
