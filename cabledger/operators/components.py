"""Connected components of a graph whose edges only connect nodes with nearby ids."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabledger.operators.joins import skew_safe_join
from cabledger.sources.workspace import checkpointed


def connected_components(
    edges_df: DataFrame, block_span: int, fan_in: int = 512
) -> DataFrame:
    """Return each ``node`` of ``edges_df`` with its ``root``, the smallest node id in its component.

    ``edges_df`` has integer ids ``low`` < ``high`` at most ``block_span`` apart. Each block of that
    many ids is solved in its own task. A node that occurs in two adjacent blocks links their roots;
    these few cross-block edges are resolved recursively in blocks ``fan_in`` times larger.
    The number of passes is therefore logarithmic in the id range, even if one component
    spans the whole graph, and no task processes more than a block.
    """
    local_roots_df = checkpointed(
        _find_roots_per_block(edges_df, block_span)
        .groupBy("node")
        .agg(F.min("root").alias("low"), F.max("root").alias("high"))
    )
    cross_block_edges_df = local_roots_df.where("low < high").select("low", "high")
    if cross_block_edges_df.isEmpty():
        return local_roots_df.selectExpr("node", "low AS root")
    merged_roots_df = connected_components(
        cross_block_edges_df.distinct(), block_span * fan_in, fan_in
    )
    relabelled_df = skew_safe_join(
        local_roots_df,
        merged_roots_df.withColumnRenamed("node", "low"),
        ["low"],
        "left",
    )
    return relabelled_df.selectExpr("node", "coalesce(root, low) AS root")


def _find_roots_per_block(edges_df: DataFrame, block_span: int) -> DataFrame:
    def find_roots(block_pdf: pd.DataFrame) -> pd.DataFrame:
        """Run union-find: attach each edge's larger root to the smaller, compress paths, and repeat."""
        nodes, endpoints = np.unique(
            block_pdf[["low", "high"]].to_numpy(), return_inverse=True
        )
        endpoints = endpoints.reshape(-1, 2)
        parent = np.arange(len(nodes))
        while len(endpoints):
            np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            endpoints = parent[endpoints]
            endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
        return pd.DataFrame({"node": nodes, "root": nodes[parent]})

    blocks_df = edges_df.selectExpr(
        "low", "high", f"(low - pmod(low, {block_span})) DIV {block_span} AS block"
    )
    return blocks_df.groupBy("block").applyInPandas(
        find_roots, "node bigint, root bigint"
    )
