"""Connected components of a graph of any shape and size, by repeated contraction."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, least, lit, xxhash64

from cabledger.llm.groups import group_sizes, salted_group_join
from cabledger.sources.workspace import checkpointed

EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, level: int = 0
) -> DataFrame:
    """Return each ``node`` in ``edges`` (two id columns) with its ``root``, the smallest id in its component.

    Edges are partitioned by the smaller hash of their endpoints to co-locate adjacent edges, and
    each task contracts its local subgraph. Nodes that appear in several tasks link their local roots,
    and those links are resolved recursively. The link count shrinks by a constant factor per level.
    """
    edges = checkpointed(edges.toDF("node", "other"))
    n_tasks = max(1, math.ceil(edges.count() / edges_per_task))

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_buffer: list[np.ndarray] = []
        for batch in batches:
            edge_buffer.append(np.column_stack((batch["node"], batch["other"])))
            if sum(map(len, edge_buffer)) > 2 * edges_per_task:
                yield _find_roots(np.concatenate(edge_buffer))
                edge_buffer.clear()
        if edge_buffer:
            yield _find_roots(np.concatenate(edge_buffer))

    partition_key = least(
        *(xxhash64(endpoint, lit(level)) for endpoint in edges.columns)
    )
    partitioned_edges = (
        edges.withColumn("owner", partition_key)
        .hint("rebalance", "owner")
        .coalesce(n_tasks)
    )
    local_roots = checkpointed(
        partitioned_edges.mapInArrow(contract_partition, "node bigint, root bigint")
    )
    if n_tasks == 1:
        return local_roots
    # Each node has about one row per task here, regardless of its degree.
    with_min_root = local_roots.withColumn(
        "least", F.min("root").over(Window.partitionBy("node"))
    )
    root_links = with_min_root.filter("root > least").select("root", "least").distinct()
    global_roots = connected_components(root_links, edges_per_task, level + 1).toDF(
        "least", "root"
    )
    labels = checkpointed(with_min_root.select("node", "least").distinct())
    relabelled = salted_group_join(
        labels,
        global_roots,
        "least",
        group_sizes(labels, "least"),
        "left",
        spread_by="node",
    )
    return checkpointed(
        relabelled.select("node", coalesce("root", "least").alias("root"))
    )


def _find_roots(edges: np.ndarray) -> pa.RecordBatch:
    """Run vectorised union-find: attach each edge's larger root to the smaller, compress paths, and repeat."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    parent = np.arange(len(nodes))
    while len(endpoints):
        np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    return pa.record_batch({"node": nodes, "root": nodes[parent]})
