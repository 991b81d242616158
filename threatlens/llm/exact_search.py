"""Exact top-k inner product search by branch and bound over columns (de Vries et al., SIGMOD 2002).

Each task stores a block of candidates as one array per dimension and accumulates inner products a few
dimensions at a time. The contribution of the remaining dimensions is bounded by the product of the query's
and candidate's residual norms. Pairs that cannot reach the query's current k-th score are pruned. Once
few pairs remain, they are compacted into index arrays so that only their values are read from then on.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from threatlens.llm.vectors import (
    VECTORS_PER_BLOCK,
    Vectors,
    to_hits_table,
    top_k_per_query,
    block_of_id,
    count_blocks,
    positions_within_runs,
    search_all_blocks,
    filter_valid_vectors,
)
from threatlens.operators.tasks import ships_with_task

DIMENSION_BLOCKS = 8

# Compact the pairs once at most this fraction of them is still active.
COMPACTION_THRESHOLD = 1 / 16

# Query batch size and maximum candidate slice size, chosen so that the score matrix fits in the CPU cache.
_QUERIES_AT_ONCE, _LONGEST_STRIP = 128, 1024

# Residual norms are padded by this fraction of the full norm to cover floating-point rounding error.
_MARGIN = 1e-6


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_size: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Return the top ``k`` candidates per query by inner product, or all of them if there are fewer.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The result has ``query_id``,
    ``rank`` (1-based), ``vec_id`` and ``score``, and is empty if either input is empty.

    A query never matches its own id, and ties go to the smaller id. If both inputs hold integers, scores
    are exact integers that saturate at the 64-bit limits; otherwise they are doubles. Shorter vectors are
    zero-padded. Rows with a null id or vector, or a null or non-finite component, are dropped. Rows are
    deduplicated by id, keeping the smallest vector.
    """
    input_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    element_type = (
        "bigint"
        if all(isinstance(input_type, IntegralType) for input_type in input_types)
        else "double"
    )
    n_blocks = count_blocks(candidates, block_size)
    blocks = filter_valid_vectors(candidates, element_type).withColumn(
        "block", block_of_id(n_blocks)
    )
    return search_all_blocks(
        filter_valid_vectors(queries, element_type),
        blocks,
        n_blocks,
        partial(search_block, k=k),
        k,
        block_size,
    )


class ColumnarVectors:
    """Vectors stored as one row per dimension, with their residual norms after each block of dimensions."""

    def __init__(self, matrix: np.ndarray, dimensions: np.ndarray) -> None:
        self.values = np.ascontiguousarray(matrix.T[dimensions], float)
        edges = np.unique(
            np.linspace(0, len(dimensions), DIMENSION_BLOCKS + 1, dtype=int)
        )
        self.blocks = [slice(start, end) for start, end in pairwise(edges)]
        squared_norms = [
            np.square(self.values[block]).sum(axis=0) for block in self.blocks
        ]
        norms = np.sqrt(
            np.cumsum([np.zeros(len(matrix)), *squared_norms[::-1]], axis=0)
        )[::-1]
        self.remaining = norms[1:] + _MARGIN * norms[0]


@ships_with_task
def search_block(query_rows: pa.Table, candidate_rows: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` hits per query within one block of candidates."""
    candidates = Vectors.of(candidate_rows)
    queries = Vectors.of(query_rows, candidates.matrix.shape[1])
    dimension_weights = np.abs(queries.matrix, dtype=float).sum(axis=0) * np.abs(
        candidates.matrix, dtype=float
    ).sum(axis=0)
    dimension_order = np.argsort(-dimension_weights)
    candidate_columns = ColumnarVectors(candidates.matrix, dimension_order)
    hits = []

    for start in range(0, len(queries.ids), _QUERIES_AT_ONCE):
        ids = queries.ids[start : start + _QUERIES_AT_ONCE]
        matrix = queries.matrix[start : start + _QUERIES_AT_ONCE]
        query_columns = ColumnarVectors(matrix, dimension_order)
        min_scores = np.full(len(ids), -np.inf)
        top_hits = (np.empty(0, int), np.empty(0, int), np.empty(0, matrix.dtype))
        for candidate_slice in _iter_candidate_slices(len(candidates.ids), k + 1):
            query, candidate = prune_candidate_pairs(
                query_columns, candidate_columns, candidate_slice, min_scores
            )
            is_not_self = ids[query] != candidates.ids[candidate]
            query = query[is_not_self]
            candidate = candidate[is_not_self]
            slice_hits = (
                query,
                candidates.ids[candidate],
                _inner_products(matrix[query], candidates.matrix[candidate]),
            )
            query, _, score = top_hits = top_k_per_query(
                *map(np.concatenate, zip(top_hits, slice_hits)), k
            )
            # Later candidates have larger ids and lose ties, so integer scores must be at least one higher.
            is_kth = positions_within_runs(query) == k - 1
            min_scores[query[is_kth]] = score[is_kth] + float(matrix.dtype.kind == "i")
        hits.append((ids[top_hits[0]], *top_hits[1:]))
    return to_hits_table(hits, queries.matrix.dtype)


def prune_candidate_pairs(
    queries: ColumnarVectors,
    candidates: ColumnarVectors,
    candidate_slice: slice,
    min_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, candidate) index pairs in the slice whose upper bound meets the query's minimum score."""
    steps = zip(queries.blocks, queries.remaining, candidates.remaining)
    partial_scores = 0
    for block, query_residual, candidate_residual in steps:
        partial_scores += (
            queries.values[block].T @ candidates.values[block, candidate_slice]
        )
        is_active = (
            partial_scores
            + np.outer(query_residual, candidate_residual[candidate_slice])
            >= min_scores[:, None]
        )
        if np.count_nonzero(is_active) <= COMPACTION_THRESHOLD * is_active.size:
            break

    query, candidate = np.nonzero(is_active)
    candidate, partial_scores = (
        candidate + candidate_slice.start,
        partial_scores[query, candidate],
    )
    for block, query_residual, candidate_residual in steps:
        partial_scores += np.einsum(
            "dp,dp->p",
            queries.values[block][:, query],
            candidates.values[block][:, candidate],
        )
        is_active = (
            partial_scores + query_residual[query] * candidate_residual[candidate]
            >= min_scores[query]
        )
        query = query[is_active]
        candidate = candidate[is_active]
        partial_scores = partial_scores[is_active]
    return query, candidate


def _iter_candidate_slices(n_candidates: int, min_size: int) -> Iterator[slice]:
    """Yield candidate slices, starting small because nothing can be pruned until a query has ``k`` scores."""
    start = 0
    while start < n_candidates:
        end = start + max(min_size, min(start, _LONGEST_STRIP))
        yield slice(start, end)
        start = end


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    products = np.einsum("pd,pd->p", left, right)
    if products.dtype.kind == "i":
        float_products = np.einsum("pd,pd->p", left, right, dtype=float)
        overflowed = np.abs(float_products - products) > 2.0**63
        products[overflowed] = np.iinfo(np.int64).max * np.sign(
            float_products[overflowed]
        ).astype(np.int64)
    return products
