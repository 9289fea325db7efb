"""Depth-first ordering of reply trees of any size or depth, using list ranking on their Euler tours."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    expr,
    lag,
    lead,
    sort_array,
)

from cabledger.sources.workspace import checkpointed

# Number of consecutive ids whose tour steps are ranked locally in one task.
IDS_PER_BLOCK = 1 << 13

_END = -1
_RANKED_SCHEMA = "step bigint, before bigint, entered bigint, open bigint"


def depth_first_order(messages: DataFrame, block_ids: int = IDS_PER_BLOCK) -> DataFrame:
    """Return each ``id`` with its ``position`` within its ``conv_id`` and its ``depth``, both zero-based.

    ``messages`` must have non-negative ids and a ``parent`` for each reply. The traversal is
    pre-order, with siblings sorted by id. An Euler tour enters and exits every message once, so a
    message's position is the number of entry steps before its own. Each step points to its
    predecessor, and pointer jumping runs first within blocks of ids, then across block boundaries.
    """
    steps = _build_euler_tour(messages, block_ids).withColumn(
        "block", expr(f"step DIV {2 * block_ids}")
    )
    ranked = checkpointed(
        steps.groupBy("block").applyInPandas(_rank_within_block, _RANKED_SCHEMA)
    )
    boundary_steps = checkpointed(
        ranked.join(
            ranked.select(col("before").alias("step")).distinct(), "step", "left_semi"
        )
    )
    while not boundary_steps.where(col("before") != _END).isEmpty():
        boundary_steps = checkpointed(_jump_pointers(boundary_steps, boundary_steps))
    entry_steps = _jump_pointers(ranked.where("step % 2 = 0"), boundary_steps)
    return entry_steps.selectExpr(
        "step DIV 2 AS id", "entered - 1 AS position", "open - 1 AS depth"
    )


def _build_euler_tour(messages: DataFrame, block_ids: int) -> DataFrame:
    """Return each tour ``step`` and its predecessor, ``before``. Step 2 * id enters a message and 2 * id + 1 exits it."""
    sibling_keys = ["conv_id", "parent"]
    # Collect siblings per block, so the work is spread across tasks even if most messages share a parent.
    block = expr(f"id DIV {block_ids} AS block")
    sibling_blocks = messages.groupBy(*sibling_keys, block).agg(
        sort_array(collect_list("id")).alias("ids")
    )
    window_spec = Window.partitionBy(*sibling_keys).orderBy("block")
    block_bounds = sibling_blocks.select(
        *sibling_keys,
        "block",
        array_min("ids").alias("first"),
        array_max("ids").alias("last"),
    )
    neighbours = block_bounds.select(
        "first",
        lag("last").over(window_spec).alias("elder"),
        lead("first").over(window_spec).isNull().alias("is_last"),
    )
    linked = sibling_blocks.withColumn("first", array_min("ids")).join(
        neighbours, "first"
    )
    siblings = checkpointed(
        linked.selectExpr(
            "parent",
            """inline(transform(ids, (id, i) -> struct(
            id AS id, if(i = 0, elder, ids[i - 1]) AS elder, is_last AND i = size(ids) - 1 AS is_last
        )))""",
        )
    )
    last_children = siblings.where("is_last AND parent IS NOT NULL").selectExpr(
        "parent AS id", "id AS youngest"
    )
    return siblings.join(last_children, "id", "left").selectExpr(f"""stack(2,
        2 * id, coalesce(2 * elder + 1, 2 * parent, {_END}),
        2 * id + 1, coalesce(2 * youngest + 1, 2 * id)
    ) AS (step, before)""")


def _rank_within_block(block: pd.DataFrame) -> pd.DataFrame:
    """Follow each step's predecessors to the block boundary, counting the messages ``entered`` and still ``open``."""
    steps = block["step"].to_numpy()
    predecessors = block["before"].to_numpy().copy()
    is_entry = 1 - steps % 2
    sums = np.column_stack((is_entry, 2 * is_entry - 1))
    pointers = pd.Index(steps).get_indexer(predecessors)
    while (active := np.flatnonzero(pointers >= 0)).size:
        targets = pointers[active]
        sums[active] += sums[targets]
        predecessors[active], pointers[active] = (
            predecessors[targets],
            pointers[targets],
        )
    return pd.DataFrame(
        {
            "step": steps,
            "before": predecessors,
            "entered": sums[:, 0],
            "open": sums[:, 1],
        }
    )


def _jump_pointers(steps: DataFrame, targets: DataFrame) -> DataFrame:
    """Point each step that has not reached the tour's start at its target's predecessor, adding the target's counts."""
    targets = targets.toDF("before", "further", "more_entered", "more_open")
    active = steps.where(col("before") != _END).join(targets, "before")
    updated = active.selectExpr(
        "step",
        "further AS before",
        "entered + more_entered AS entered",
        "open + more_open AS open",
    )
    return steps.where(col("before") == _END).unionByName(updated)
