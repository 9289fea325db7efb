"""Top-k rankings and grand totals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, pmod, struct, when

from cabledger.sources.workspace import checkpointed

_BUCKETS_PER_RANK = 16


def top_rows(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, with their row number in a leading ``place`` column.

    Each task keeps its local top ``k``, which avoids a full sort, and only ``k`` rows are numbered.
    """
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def top_rows_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their row number in ``place``.

    Spark applies the limit within each task before the shuffle, so a large group is never sent whole to one task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def top_rows_per_score(
    df: DataFrame,
    label_col: str,
    scores: Mapping[str, Column],
    tiebreakers: Sequence[Column],
    k: int,
    maxima_df: DataFrame | None = None,
) -> DataFrame:
    """Return the top ``k`` rows for each of ``scores``, ignoring nulls, with the score name in ``label_col``.

    This takes two scans and very little sorting, regardless of the number of scores. The first scan hashes
    the rows into a few buckets and finds each bucket's maximum. At least ``k`` rows reach the ``k``-th
    largest maximum, so the second scan can filter out every row below that threshold. To skip the first
    scan, pass ``maxima_df`` with each score's maxima over any grouping of the rows.
    """
    if maxima_df is None:
        bucket = pmod(F.hash(*df.columns), _BUCKETS_PER_RANK * k)
        maxima_df = df.groupBy(bucket).agg(
            *(F.max(score).alias(name) for name, score in scores.items())
        )
    kth_maxima = (
        expr(f"get(sort_array(array_agg({name}), false), {k - 1}) AS {name}")
        for name in scores
    )
    thresholds = maxima_df.agg(struct(*kth_maxima)).scalar()
    candidate_scores = {
        name: when(score < thresholds[name], None).otherwise(score)
        for name, score in scores.items()
    }
    candidates_df = df.withColumns(candidate_scores).unpivot(
        df.columns, list(scores), label_col, "_score"
    )
    ranked_df = top_rows_per_group(
        candidates_df.filter("_score IS NOT NULL"),
        [label_col],
        [desc("_score"), *tiebreakers],
        k,
    )
    return ranked_df.select(label_col, "place", *df.columns)


def with_grand_total(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add the sum of ``value_col`` over all of ``df`` to every row as ``output_col``.

    The input is checkpointed first, so computing the total does not rescan the upstream data.
    """
    checkpointed_df = checkpointed(df)
    return checkpointed_df.withColumn(
        output_col, checkpointed_df.agg(F.sum(value_col)).scalar()
    )
