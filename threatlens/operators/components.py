"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration ranks the nodes randomly and contracts the graph by merging every node into the
lowest-ranked node it is known to be connected to. This removes a constant fraction of the nodes on
average, so long chains converge in logarithmically many iterations. Each task also computes the
components of its own partition, which usually removes far more. Edges are partitioned evenly
rather than by node, so high-degree nodes do not cause skew.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.operators.lookup import Lookup
from threatlens.operators.tasks import ships_with_task
from threatlens.sources.workspace import materialize

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` and its ``component``, given edges between non-null nodes ``a`` and ``b``.

    A component is identified by one of its nodes. Tasks hold node IDs in memory, so hash long IDs first.
    """
    merge_maps = []
    edges = materialize(edges.select("a", "b"))
    while (n_edges := edges.count()) > edges_per_task:
        repartitioned = edges.repartition(math.ceil(n_edges / edges_per_task), "a", "b")
        merge_maps.append(
            Lookup(_find_merge_targets(repartitioned, seed=len(merge_maps)))
        )
        edges = materialize(_contract_edges(edges, merge_maps[-1]))

    # The remaining edges fit in one partition, so its local components are final.
    components = materialize(
        _find_local_components(edges.repartition(1), seed=len(merge_maps)).drop("rank")
    )

    # Compose the mappings in reverse order so that each table is joined to a smaller one.
    for merge_map in reversed(merge_maps):
        resolved = Lookup(components.toDF("component", "final")).join(
            merge_map.table, ["component"], "left", "node"
        )
        components = materialize(
            resolved.select("node", F.coalesce("final", "component").alias("component"))
        )
    return components


def _find_local_components(edges: DataFrame, seed: int) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()
    ranked = edges.withColumns(
        {
            f"{endpoint}_rank": F.xxhash64(F.lit(seed), endpoint)
            for endpoint in ("a", "b")
        }
    )
    return ranked.mapInPandas(
        _label_partition_components,
        f"node {node_type}, component {node_type}, rank bigint",
    )


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    lowest_ranked = F.min(F.struct("rank", "component"))["component"]
    return (
        _find_local_components(edges, seed)
        .groupBy("node")
        .agg(lowest_ranked.alias("component"))
    )


def _contract_edges(edges: DataFrame, merge_map: Lookup) -> DataFrame:
    """Replace endpoints with their merge targets, salting each join by the opposite endpoint to avoid skew."""
    relabeled = merge_map.join(edges.toDF("node", "b"), ["node"], spread_by="b")
    relabeled = relabeled.selectExpr("node AS a", "component AS new_a", "b AS node")
    return (
        merge_map.join(relabeled, ["node"], spread_by="a")
        .where("new_a != component")
        .selectExpr("least(new_a, component) AS a", "greatest(new_a, component) AS b")
        .distinct()
    )


@ships_with_task
def _label_partition_components(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Label each node with the lowest-ranked node reachable through the partition's edges."""
    frames = list(batches)
    if not frames:
        return
    edges = pd.concat(frames)
    ranks = np.concatenate([edges["a_rank"], edges["b_rank"]])
    by_rank = pd.Series(ranks, index=np.concatenate([edges["a"], edges["b"]]))
    by_rank = by_rank[~by_rank.index.duplicated()].sort_values()
    a = by_rank.index.get_indexer(edges["a"])
    b = by_rank.index.get_indexer(edges["b"])

    root = np.arange(len(by_rank))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    yield pd.DataFrame(
        {
            "node": by_rank.index,
            "component": by_rank.index[root],
            "rank": by_rank.to_numpy()[root],
        }
    )
