"""Approximate nearest neighbour search by inner product, using one robustly pruned graph per shard.

Vectors are hash-partitioned into shards of bounded size, and every one is indexed. Inner product is not a
distance metric, so each graph is built on the vectors inverted in the unit sphere (Zhou et al., NeurIPS
2019). This places high-norm vectors, which rank highest for most queries, close together. Every query runs
a beam search on every shard, and the results are scored exactly and merged.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.defaults import SEED
from threatlens.llm.pruned_graph import (
    BATCH_SIZE,
    NO_NODE,
    beam_search,
    build_graph,
    entry_nodes,
)
from threatlens.llm.vectors import (
    VECTORS_PER_BLOCK,
    Vectors,
    to_hits_table,
    as_matrix,
    top_k_per_query,
    block_of_id,
    count_blocks,
    repartition_by_group,
    search_all_blocks,
    filter_valid_vectors,
)
from threatlens.operators.tasks import ships_with_task
from threatlens.sources.workspace import materialize

DEGREE = 48
BUILD_BEAM = 64
SEARCH_BEAM = 128
ALPHA = 1.2

INDEX_SCHEMA = "block bigint, node int, vec_ids array<bigint>, embedding array<double>, neighbours array<int>, is_entry boolean"

# Lower bound on a vector's norm, as a fraction of the shard's largest norm. Used only for graph construction.
_MIN_NORM = 1e-6


def build_index(
    vectors: DataFrame,
    shard_size: int = VECTORS_PER_BLOCK,
    degree: int = DEGREE,
    beam: int = BUILD_BEAM,
    alpha: float = ALPHA,
) -> DataFrame:
    """Index a DataFrame of ``vec_id`` and ``embedding``. The index has one row per node and can be saved as is.

    Duplicate vectors share a node. Rows with a null id, a null or zero vector, or a null or
    non-finite component are dropped. Rows are deduplicated by id, keeping the smallest vector.
    Shorter vectors are zero-padded. Other columns are ignored, and empty input produces an empty index.
    """
    n_shards = count_blocks(vectors, shard_size)
    shards = repartition_by_group(
        _filter_nonzero_vectors(vectors).withColumn("block", block_of_id(n_shards)),
        "block",
        n_shards,
    )
    build = partial(index_shard, degree=degree, beam=beam, alpha=alpha)
    return materialize(
        shards.groupBy("task", "block").applyInArrow(
            lambda rows: build(rows), INDEX_SCHEMA
        )
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam: int = SEARCH_BEAM,
    block_size: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Return up to ``k`` neighbours per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    The score is the exact inner product in double precision, and ties go to the smaller id. A query
    never matches its own id. Queries follow the same input rules as ``build_index``.
    """
    n_shards = 1 + (index.agg(F.max("block")).first()[0] or 0)
    search = partial(search_shard, k=k, beam=max(beam, k + 1))
    return search_all_blocks(
        _filter_nonzero_vectors(queries), index, n_shards, search, k, block_size
    )


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact results found by the approximate search, or 1 if ``exact`` is empty."""
    hits = approximate.select("query_id", "vec_id", F.lit(1).alias("is_found"))
    joined = exact.select("query_id", "vec_id").join(
        hits, ["query_id", "vec_id"], "left"
    )
    return joined.agg(
        F.coalesce(F.try_divide(F.count("is_found"), F.count("*")), F.lit(1.0))
    ).first()[0]


def _filter_nonzero_vectors(rows: DataFrame) -> DataFrame:
    return filter_valid_vectors(rows).filter(F.exists("embedding", lambda x: x != 0))


@ships_with_task
def index_shard(rows: pa.Table, degree: int, beam: int, alpha: float) -> pa.Table:
    """Build one shard's graph nodes. The result depends only on the set of rows, so task retries are deterministic."""
    vectors = Vectors.of(rows)
    points, inverse_indices, n_copies = np.unique(
        vectors.matrix, axis=0, return_inverse=True, return_counts=True
    )
    ids = _to_list_array(
        vectors.ids[np.argsort(inverse_indices, kind="stable")], n_copies
    )
    order = np.random.default_rng(SEED).permutation(len(points))
    points, ids = points[order], ids.take(order)

    unit_vectors, norms = _normalize_vectors(points)
    inverted_points = unit_vectors / np.maximum(norms / norms.max(), _MIN_NORM).astype(
        np.float32
    )
    graph = build_graph(inverted_points, degree, beam, alpha)
    return pa.table(
        {
            "block": rows["block"][: len(points)],
            "node": np.arange(len(points), dtype=np.int32),
            "vec_ids": ids,
            "embedding": _to_list_array(points.ravel(), np.full(*points.shape)),
            "neighbours": _to_list_array(
                graph[graph != NO_NODE], (graph != NO_NODE).sum(axis=1)
            ),
            "is_entry": entry_nodes(graph, norms[:, 0]),
        }
    )


def search_shard(query_rows: pa.Table, nodes: pa.Table, k: int, beam: int) -> pa.Table:
    """Run a beam search on one shard and return each query's top ``k`` hits among the expanded nodes."""
    if not nodes.num_rows:
        return to_hits_table([], np.float64)
    nodes = nodes.sort_by("node")
    points = as_matrix(nodes["embedding"])
    graph = as_matrix(nodes["neighbours"], filler=NO_NODE)
    scaled = (points / np.abs(points).max()).astype(np.float32)
    entry_points = np.flatnonzero(nodes["is_entry"])
    # Duplicate vectors tie, so only the k smallest ids can rank. Keep one extra in case the query's id is among them.
    ids = pc.list_slice(nodes["vec_ids"].combine_chunks(), 0, k + 1)
    queries = Vectors.of(query_rows, points.shape[1])
    hits = []

    for start in range(0, len(queries.ids), BATCH_SIZE):
        query_ids = queries.ids[start : start + BATCH_SIZE]
        query_vectors = queries.matrix[start : start + BATCH_SIZE]
        expanded = beam_search(
            graph, scaled, _normalize_vectors(query_vectors)[0], entry_points, beam
        )
        query = np.nonzero(expanded != NO_NODE)[0]
        node = expanded[expanded != NO_NODE]
        scores = np.einsum("pd,pd->p", query_vectors[query], points[node])
        node_vec_ids = ids.take(node)
        pair = pc.list_parent_indices(node_vec_ids).to_numpy()
        vec_id = node_vec_ids.flatten().to_numpy()
        is_not_self = query_ids[query[pair]] != vec_id
        pair = pair[is_not_self]
        hits.append(
            top_k_per_query(
                query_ids[query[pair]], vec_id[is_not_self], scores[pair], k
            )
        )
    return to_hits_table(hits, np.float64)


def _normalize_vectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows as float32 unit vectors, and their L2 norms as a column vector."""
    norms = np.hypot.reduce(
        matrix, axis=1, keepdims=True, initial=np.finfo(float).smallest_subnormal
    )
    return (matrix / norms).astype(np.float32), norms


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)), values)
