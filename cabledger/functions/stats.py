"""Ratios and correlations that return null instead of raising an error when undefined."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regr_sxx, regr_sxy, regr_syy, sqrt, try_divide, when


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(part, total) * 100


def is_non_constant(value: Column | str) -> Column:
    """Return whether ``value`` varies within a group. Avoids variance, where merging partials adds rounding error."""
    return F.min(value) < F.max(value)


def pearson(x: Column, y: Column) -> Column:
    """Compute a group's Pearson correlation over non-null pairs; null if either column is constant across them."""
    both_vary = is_non_constant(when(y.isNotNull(), x)) & is_non_constant(
        when(x.isNotNull(), y)
    )
    denominator = sqrt(regr_sxx(y, x)) * sqrt(regr_syy(y, x))
    return when(both_vary, try_divide(regr_sxy(y, x), denominator))
