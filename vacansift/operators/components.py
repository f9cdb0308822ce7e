"""Connected components by recursive graph contraction.

Each task computes local components from the edges in its partition. A node in several partitions links
their components, and these links form a smaller graph that is solved recursively. Chains
shrink by a constant factor per level, and a high-degree node's edges are spread across tasks.
"""

from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vacansift.operators.joins import lookup_join
from vacansift.operators.relational import aggregate
from vacansift.session import rows_per_task
from vacansift.sources.scratch import materialize, materialize_as_parquet


def star_edges(members: DataFrame, keys: Sequence[str], node_column: str) -> DataFrame:
    """Build edges (`a`, `b`) that connect all nodes sharing the `keys`: one per node rather than per pair."""
    groups = aggregate(
        members, keys, b=f"min({node_column})", _last=f"max({node_column})"
    )
    hubs = materialize_as_parquet(groups.filter("b != _last").drop("_last"))
    return lookup_join(members, hubs, keys).selectExpr(f"{node_column} AS a", "b")


def _local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node in a partition with the lowest node id reachable through that partition's edges."""
    edges = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    if not edges:
        return
    nodes, endpoints = np.unique(np.concatenate(edges).ravel(), return_inverse=True)
    parent = np.arange(len(nodes))
    while not np.array_equal(
        left := parent[endpoints[::2]], right := parent[endpoints[1::2]]
    ):
        # Union-find: link the higher root of every edge to the lower one, then compress paths.
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    yield pa.record_batch({"node": nodes, "component": nodes[parent]})


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every `node` of the bigint edges (`a`, `b`) with its `component`'s lowest id, ignoring self-loops."""
    # Orient each edge by hash, so that even a chain of ascending ids contracts.
    is_forward = "xxhash64(a, 0) < xxhash64(b, 0)"
    oriented = edges.filter("a != b").selectExpr(
        f"IF({is_forward}, a, b) AS a", f"IF({is_forward}, b, a) AS b"
    )
    oriented = materialize(oriented.distinct())
    num_partitions = max(1, ceil(oriented.count() / rows_per_task(edges.sparkSession)))
    partitioned = (
        oriented.repartitionByRange(num_partitions, "a", "b")
        if num_partitions > 1
        else oriented.coalesce(1)
    )
    local_labels = partitioned.mapInArrow(
        _local_components, "node bigint, component bigint"
    )
    if num_partitions == 1:
        return materialize_as_parquet(local_labels)

    # A node has at most one local component per partition, which bounds the size of the collected set.
    nodes = materialize(
        aggregate(
            local_labels, ["node"], a="min(component)", others="collect_set(component)"
        )
    )
    merged = connected_components(
        nodes.selectExpr("a", "explode(others) AS b")
    ).withColumnRenamed("node", "a")
    labelled = lookup_join(nodes.drop("others"), merged, ["a"], "left")
    return materialize_as_parquet(
        labelled.selectExpr("node", "coalesce(component, a) AS component")
    )
