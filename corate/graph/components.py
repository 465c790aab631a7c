"""Connected components by randomised contraction (Bögeholz et al., ICDE 2020).

Each node gets a random priority (the ``lot`` column) and merges into the node with the lowest
priority value reachable from it within any single task's edges. This covers all its neighbours, so
each pass shrinks the graph by a constant factor in expectation, and even a long chain needs only
O(log n) passes. A high-degree node yields one row per task; its neighbours are never collected.
"""

import math
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.graph import union_find
from corate.scale.lookup import lookup_join
from corate.scale.scratch import RollingCheckpoint, materialize, materialize_scoped

cloudpickle.register_pickle_by_value(union_find)

# Number of edges that one task processes in memory with union-find.
LINKS_PER_TASK = 500_000


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``(node, component, size)`` for every node; the component ID is its lowest node ID.

    ``edges`` must be materialized and have two node columns. ``nodes`` must have no duplicates.
    """
    joined = nodes.toDF("node").join(component_representatives(edges), "node", "left")
    roots = materialize(
        joined.select("node", F.coalesce("leader", "node").alias("leader"))
    )
    components = roots.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(roots, components, "leader").drop("leader")


def component_representatives(edges: DataFrame) -> DataFrame:
    """Materialize ``(node, leader)`` for every node in a materialized edge list.

    ``leader`` is an arbitrary representative of the node's component. Two nodes are connected if
    and only if they have the same representative.
    """
    return materialize_scoped(
        edges.sparkSession, lambda: _find_representatives(edges.toDF("a", "b"))
    )


def _find_representatives(edges: DataFrame) -> DataFrame:
    mappings = []
    checkpoint = RollingCheckpoint(edges.sparkSession)
    while num_edges := edges.count():
        mappings.append(
            materialize(_pick_representatives(edges, num_edges, seed=len(mappings)))
        )
        edges = checkpoint.store(_contract_edges(edges, mappings[-1]))
    roots = mappings.pop() if mappings else edges.toDF("node", "leader")
    for mapping in reversed(mappings):
        joined = lookup_join(
            mapping, roots.toDF("leader", "root"), "leader", how="left"
        )
        roots = joined.select("node", F.coalesce("root", "leader").alias("leader"))
        roots = checkpoint.store(roots)
    return roots


def _pick_representatives(edges: DataFrame, num_edges: int, seed: int) -> DataFrame:
    priority_cols = {
        f"lot_{endpoint}": F.xxhash64(endpoint, F.lit(seed)) for endpoint in "ab"
    }
    node_type = edges.schema["a"].dataType.simpleString()
    local_union_find = partial(union_find.local_leaders, limit=LINKS_PER_TASK)
    return (
        edges.coalesce(math.ceil(num_edges / LINKS_PER_TASK))
        .withColumns(priority_cols)
        .mapInArrow(
            local_union_find, f"node {node_type}, leader {node_type}, lot BIGINT"
        )
        .groupBy("node")
        .agg(F.min_by("leader", "lot").alias("leader"))
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = lookup_join(
            edges, representatives.toDF(endpoint, f"leader_{endpoint}"), endpoint
        )
    endpoints = "leader_a", "leader_b"
    contracted = edges.select(
        F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b")
    )
    return contracted.filter(F.col("a") != F.col("b")).distinct()
