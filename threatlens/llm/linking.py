"""Link matching members within groups of any size, without enumerating all pairs.

The output edges have the same connected components as the graph of all matching pairs. Tasks compute a
spanning forest for each bounded-size tile. A small group fits in one tile. A large group takes three passes:

1. Split the group into blocks, one tile each. The member with the most matches in this pass is the group's hub.
2. Replicate the hub to every block. The members connected to it form the core.
3. Compare blocks of non-core members against all blocks. Pairs within the core are skipped.

The cost is therefore linear for a group of near-duplicates of any size, even if they match only their
original, and no connectivity is lost in other groups.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlens.operators.lookup import Lookup
from threatlens.operators.tasks import ships_with_task
from threatlens.sources.workspace import materialize

# A Matcher takes a tile's payload values and offsets and returns a predicate that tests a member against candidates.
MatchPredicate = Callable[[int, np.ndarray], np.ndarray]
Matcher = Callable[[np.ndarray, np.ndarray], MatchPredicate]

# Member roles within a tile. Pairs on the same side (left or right) are compared in a different tile.
_HUB, _PLAIN, _LEFT, _RIGHT = range(4)
_TILE_KEYS = ("group", "low", "high")


def link_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    matcher: Matcher,
    block_weight: int,
    prune: Callable[[DataFrame], DataFrame] = lambda members: members.withColumn(
        "is_apart", F.lit(False)
    ),
) -> DataFrame:
    """Build edges (``a``, ``b``) from members (``group``, ``node``, ``weight``) and per-``node`` ``payload`` arrays.

    A tile's total weight is at most about twice ``block_weight``. Both inputs are read multiple times.
    Before the third pass, ``prune`` may drop members that cannot match anything, and set ``is_apart``
    on those that cannot match each other.
    """
    compute_edges = partial(_compute_spanning_edges, payloads=payloads, matcher=matcher)
    n_blocks = F.ceil(F.sum("weight") / block_weight).alias("n_blocks")
    large_groups = Lookup(members.groupBy("group").agg(n_blocks).filter("n_blocks > 2"))
    block_id = F.coalesce(F.pmod(F.xxhash64("group", "node"), "n_blocks"), F.lit(0))
    blocks = _assign_tile(
        large_groups.join(members, ["group"], "left", spread_by="node"),
        block_id,
        _PLAIN,
    )
    edges = materialize(compute_edges(blocks))

    if large_groups.n_rows:
        top_nodes = edges.groupBy("group").agg(
            F.max(F.struct("n_reached", "a"))["a"].alias("node")
        )
        hubs = Lookup(large_groups.join(top_nodes, ["group"]))
        hub_replicas = _assign_tile(
            hubs.table, F.explode(F.expr("sequence(0, n_blocks - 1)")), _HUB
        )
        hub_blocks = hubs.join(blocks, ["group"], "semi", spread_by="node")
        core_edges = materialize(
            compute_edges(
                hub_blocks.unionByName(hub_replicas, allowMissingColumns=True)
            )
        )
        edges = edges.union(core_edges)

        core_nodes = core_edges.selectExpr(
            "`group`", "a AS node", "true AS in_core"
        ).distinct()
        flagged = materialize(
            blocks.filter("n_blocks IS NOT NULL").join(
                core_nodes, ["group", "node"], "left"
            )
        )
        if not flagged.filter("in_core IS NULL").isEmpty():
            edges = edges.union(
                compute_edges(
                    _build_remaining_tiles(materialize(prune(flagged)), block_weight)
                )
            )
    return edges.filter("a != b").select("a", "b").distinct()


def _assign_tile(members: DataFrame, block_id: Column, role: int) -> DataFrame:
    return members.withColumn("low", block_id).withColumns(
        {"high": F.col("low"), "role": F.lit(role)}
    )


def _build_remaining_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Split members into blocks by kind, then pair ``open`` blocks with all blocks and ``apart`` with ``core``."""
    kinds = ("open", "apart", "core")
    members = members.withColumn(
        "kind", F.expr("if(in_core, 'core', if(is_apart, 'apart', 'open'))")
    )
    weights = {
        kind: F.sum(F.when(F.col("kind") == kind, F.col("weight")).otherwise(0))
        for kind in kinds
    }
    counts = Lookup(
        members.groupBy("group").agg(
            *(F.ceil(weights[kind] / block_weight).alias(kind) for kind in kinds)
        )
    )

    def list_ids(*selected: str) -> Column:
        """Return all block IDs of the selected kinds. IDs are interleaved across kinds."""
        exprs = (
            f"sequence({kinds.index(kind)}, {len(kinds)} * ({kind} + 1), {len(kinds)})"
            for kind in selected
        )
        return F.concat(
            *(
                F.slice(F.expr(expr), 1, F.col(kind).cast("int"))
                for expr, kind in zip(exprs, selected)
            )
        )

    def by_kind(*values: Column) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("kind") == kind, value)
                for kind, value in zip(kinds, values)
            )
        )

    block_ids = (
        len(kinds) * F.pmod(F.xxhash64("node", "group"), kind) + offset
        for offset, kind in enumerate(kinds)
    )
    role = (
        F.when(F.expr("block < partner"), _LEFT)
        .when(F.expr("block > partner"), _RIGHT)
        .otherwise(_PLAIN)
    )
    return (
        counts.join(members, ["group"], spread_by="node")
        .withColumn("block", by_kind(*block_ids))
        .withColumn(
            "partner",
            F.explode(
                by_kind(
                    list_ids(*kinds),
                    list_ids("open", "core"),
                    list_ids("open", "apart"),
                )
            ),
        )
        .withColumns(
            {
                "low": F.least("block", "partner"),
                "high": F.greatest("block", "partner"),
                "role": role,
            }
        )
    )


def _compute_spanning_edges(
    tiles: DataFrame, payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    with_payloads = tiles.select(*_TILE_KEYS, "node", "role").join(
        payloads.select("node", "payload"), "node"
    )
    sorted_tiles = with_payloads.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "role", "node"
    )
    output_schema = "group bigint, a bigint, b bigint, n_reached bigint"
    return sorted_tiles.mapInArrow(
        partial(_iter_spanning_edges, matcher=matcher), output_schema
    )


@ships_with_task
def _iter_spanning_edges(
    batches: Iterator[pa.RecordBatch], matcher: Matcher
) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each matched member to the root (first member) of its component within the tile."""
    for rows, bounds in _rebatch_by_tile(batches):
        nodes = rows["node"].to_numpy()
        roles = rows["role"].to_numpy()
        payloads = rows["payload"]
        values = payloads.values.to_numpy()
        offsets = payloads.offsets.to_numpy()
        roots = np.empty_like(nodes)
        n_reached = np.empty_like(nodes)
        for start, end in pairwise(bounds):
            matches = matcher(
                values[offsets[start] : offsets[end]],
                offsets[start : end + 1] - offsets[start],
            )
            tile_roots, n_reached[start:end] = _expand_components(
                roles[start:end], matches
            )
            roots[start:end] = start + tile_roots
        edges = pa.record_batch(
            {
                "group": rows["group"],
                "a": nodes,
                "b": nodes[roots],
                "n_reached": n_reached,
            }
        )
        yield edges.filter((roots != np.arange(len(nodes))) | (n_reached > 0))


def _expand_components(
    roles: np.ndarray, matches: MatchPredicate
) -> tuple[np.ndarray, np.ndarray]:
    """Return each member's component root and the number of previously unvisited members it matched.

    Visited members are excluded from later searches. If the tile has a hub, only its component is expanded.
    """
    roots = np.arange(len(roles))
    n_reached = np.zeros(len(roles), int)
    unvisited = np.arange(len(roles))
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        stack = [root]
        while stack and len(unvisited):
            node = stack.pop()
            candidates = (
                unvisited[roles[unvisited] != roles[node]]
                if roles[node] in (_LEFT, _RIGHT)
                else unvisited
            )
            if len(matched := candidates[matches(node, candidates)]):
                roots[matched], n_reached[node] = root, len(matched)
                stack.extend(matched)
                unvisited = unvisited[roots[unvisited] != root]
        if roles[root] == _HUB:
            break
    return roots, n_reached


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Rebatch sorted rows so that no tile spans batches, and yield each batch with its tile boundaries."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        keys = np.column_stack([rows[name].to_numpy() for name in _TILE_KEYS])
        starts = [
            0,
            *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(),
        ]
        if len(starts) > 1:
            yield rows.slice(0, starts[-1]), starts
        pending = [rows.slice(starts[-1])]
    yield from ((rows, [0, len(rows)]) for rows in pending if len(rows))
