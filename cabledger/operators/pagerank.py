"""Weighted PageRank (Page, Brin, Motwani and Winograd, 1999) over an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, zeroifnull

from cabledger.operators.frames import union_by_name
from cabledger.sources.workspace import checkpointed

_ITERATIONS_PER_CHECKPOINT = 5


def pagerank(
    edges_df: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank from ``edges_df``: distinct, non-null ``source`` and ``target`` pairs with a ``weight``.

    Returns ``node``, ``score``, ``out_weight`` and ``in_weight``. Scores are initialised uniformly and sum
    to 1. A dangling node (one with no outgoing edges) distributes its score evenly across all nodes.
    """
    edges_df = checkpointed(edges_df)
    outgoing_df = edges_df.selectExpr("source AS node", "weight AS out_weight")
    incoming_df = edges_df.selectExpr("target AS node", "weight AS in_weight")
    weight_totals = (
        zeroifnull(F.sum(name)).alias(name) for name in ("out_weight", "in_weight")
    )
    nodes_df = checkpointed(
        union_by_name([outgoing_df, incoming_df]).groupBy("node").agg(*weight_totals)
    )
    transitions_df = checkpointed(_build_transitions(edges_df, nodes_df))

    scores_df = transitions_df.groupBy(col("target").alias("holder")).agg(
        F.sum("restart").alias("score")
    )
    updated_score = F.sum(
        expr(f"{damping}D * share * zeroifnull(score) + (1 - {damping}D) * restart")
    )
    for iteration in range(1, iterations + 1):
        contributions_df = transitions_df.join(
            scores_df.hint("shuffle_hash"), expr("source = holder"), "left"
        )
        scores_df = contributions_df.groupBy(col("target").alias("holder")).agg(
            updated_score.alias("score")
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores_df = checkpointed(scores_df)
    return scores_df.select("holder.node", "score").join(nodes_df, "node")


def _build_transitions(edges_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Build the source-to-target transition probabilities (``share``) and the ``restart`` probabilities.

    A virtual null node accumulates the score of all dangling nodes: it receives a copy of their incoming
    transitions and distributes its score evenly to every node. Each iteration is then a single join and sum,
    with no separate global total to compute. Node ids are wrapped in structs so the null node matches in joins.
    """
    uniform_prob = lit(1 / max(nodes_df.count(), 1))
    out_edges_df = edges_df.join(
        nodes_df.selectExpr("node AS source", "out_weight"), "source"
    )
    transitions_df = union_by_name(
        [
            out_edges_df.selectExpr(
                "source", "target", "weight / out_weight AS share", "0D AS restart"
            ),
            nodes_df.select(
                col("node").alias("target"),
                uniform_prob.alias("share"),
                uniform_prob.alias("restart"),
            ),
        ]
    )
    return (
        transitions_df.join(
            nodes_df.selectExpr("node AS target", "out_weight = 0 AS is_dead_end"),
            "target",
        )
        .withColumn(
            "target",
            explode(expr("if(is_dead_end, array(target, NULL), array(target))")),
        )
        .selectExpr(
            "struct(source AS node) AS source",
            "struct(target AS node) AS target",
            "share",
            "restart",
        )
    )
