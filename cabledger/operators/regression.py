"""Linear models fitted with aggregations, so each fit takes a single scan and shuffles no input rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    expr,
    var_pop,
    when,
    zeroifnull,
)

from cabledger.functions.stats import is_non_constant
from cabledger.operators.joins import skew_safe_join
from cabledger.sources.workspace import checkpointed

# Two features are treated as collinear if the unexplained variance ratio between them (1 - r^2) is below this.
_COLLINEARITY_THRESHOLD = 1e-11


def fit_two_feature_ols(
    df: DataFrame,
    target_col: str,
    x1_col: str,
    x2_col: str,
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Fit ordinary least squares of ``target_col`` on two features per group. All three must be non-null.

    Returns ``training_rows``, ``target_mean``, ``intercept``, ``first_slope``, ``second_slope`` and
    ``r_squared``. The last four are null if there is no unique solution; ``r_squared`` is also null if
    the target is constant. Uses centred moments for numerical stability on large inputs.
    """
    moments = df.groupBy(*group_keys).agg(
        count("*").alias("training_rows"),
        avg(target_col).alias("target_mean"),
        avg(x1_col).alias("mean_1"),
        avg(x2_col).alias("mean_2"),
        when(is_non_constant(target_col), var_pop(target_col)).alias("var_y"),
        when(is_non_constant(x1_col), var_pop(x1_col)).alias("var_1"),
        when(is_non_constant(x2_col), var_pop(x2_col)).alias("var_2"),
        covar_pop(x1_col, x2_col).alias("cov_12"),
        covar_pop(x1_col, target_col).alias("cov_1y"),
        covar_pop(x2_col, target_col).alias("cov_2y"),
    )
    determinant = expr("var_1 * var_2 - cov_12 * cov_12")
    safe_determinant = when(
        determinant > expr("var_1 * var_2") * _COLLINEARITY_THRESHOLD, determinant
    )
    slopes = {
        "first_slope": expr("var_2 * cov_1y - cov_12 * cov_2y") / safe_determinant,
        "second_slope": expr("var_1 * cov_2y - cov_12 * cov_1y") / safe_determinant,
    }
    return moments.withColumns(slopes).selectExpr(
        *group_keys,
        "training_rows",
        "target_mean",
        "target_mean - first_slope * mean_1 - second_slope * mean_2 AS intercept",
        *slopes,
        "try_divide(first_slope * cov_1y + second_slope * cov_2y, var_y) AS r_squared",
    )


def fit_effects(
    df: DataFrame, residual_col: str, factors: Sequence[str], prior_weight: int = 20
) -> dict[str, DataFrame]:
    """Estimate each factor level's additive effect, returning one table of levels and ``effect`` per factor.

    An effect is the level's mean residual, smoothed with ``prior_weight`` zero-valued pseudo-observations
    to shrink rare levels towards zero. The factors must share a type. They are aggregated independently
    rather than crossed, so each task emits one row per level regardless of its input size.
    """
    by_level = df.unpivot(residual_col, list(factors), "factor", "value").groupBy(
        "factor", "value"
    )
    effects = checkpointed(
        by_level.agg(
            (F.sum(residual_col) / (count("*") + prior_weight)).alias("effect")
        )
    )
    return {
        name: effects.filter(col("factor") == name).selectExpr(
            f"value AS {name}", "effect"
        )
        for name in factors
    }


def add_effects(
    df: DataFrame, column: str, effects: Mapping[str, DataFrame]
) -> DataFrame:
    """Add the effects of each row's factor levels to ``column``. Unseen levels contribute zero."""
    for factor, factor_effects in effects.items():
        df = skew_safe_join(df, factor_effects, [factor], "left")
        df = df.withColumn(column, col(column) + zeroifnull("effect")).drop("effect")
    return df
