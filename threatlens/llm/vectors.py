"""Shared vector search utilities: input validation, bounded-size tiling and top-k merging."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from threatlens.operators.tasks import ships_with_task

VECTORS_PER_BLOCK = 16_384

_TASKS_PER_CORE = 64


def filter_valid_vectors(df: DataFrame, element_type: str = "double") -> DataFrame:
    """Select ``vec_id`` and ``embedding`` where both are non-null and no component is null or non-finite."""
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    valid_df = df.filter(F.isnotnull("vec_id") & is_finite)
    return valid_df.select(
        F.col("vec_id").cast("bigint"),
        F.col("embedding").cast(f"array<{element_type}>"),
    )


def count_blocks(df: DataFrame, rows_per_block: int) -> int:
    """Return the number of blocks needed to hold the rows (at least one)."""
    return max(1, math.ceil(df.count() / rows_per_block))


def block_of_id(n_blocks: int) -> Column:
    """Assign a block by hashing ``vec_id``, so duplicate vectors are distributed evenly."""
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks))


def repartition_by_group(df: DataFrame, group_col: str, n_groups: int) -> DataFrame:
    """Partition numbered groups round-robin. They are small but compute-heavy, and Spark would coalesce them."""
    n_tasks = min(
        n_groups, _TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )
    return df.withColumn(
        "task", (F.col(group_col) % n_tasks).cast("int")
    ).repartitionById(n_tasks, "task")


def search_all_blocks(
    queries_df: DataFrame,
    blocks_df: DataFrame,
    n_blocks: int,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    k: int,
    queries_per_block: int,
) -> DataFrame:
    """Run ``search`` on every pair of query block and numbered ``block``, and rank the top ``k`` hits per query."""
    n_query_blocks = count_blocks(queries_df, queries_per_block)

    def replicate_to_tiles(
        df: DataFrame, start: Column, count: int, step: int
    ) -> GroupedData:
        replicated_df = df.withColumn(
            "tile",
            F.explode(F.sequence(start, start + (count - 1) * step, F.lit(step))),
        )
        return repartition_by_group(
            replicated_df, "tile", n_blocks * n_query_blocks
        ).groupBy("task", "tile")

    score_type = queries_df.schema["embedding"].dataType.elementType.simpleString()
    hits_df = (
        replicate_to_tiles(
            queries_df, block_of_id(n_query_blocks), n_blocks, n_query_blocks
        )
        .cogroup(
            replicate_to_tiles(
                blocks_df, F.col("block") * n_query_blocks, n_query_blocks, 1
            )
        )
        .applyInArrow(
            lambda left, right: search(left, right),
            f"query_id bigint, vec_id bigint, score {score_type}",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


@ships_with_task
def as_matrix(
    lists: pa.ChunkedArray, width: int | None = None, filler: int = 0
) -> np.ndarray:
    """Stack lists as matrix rows, padded or truncated to ``width`` (by default, the longest list's length)."""
    lengths = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.full(
        (len(lengths), max(lengths.max(initial=1), width or 0)), filler, values.dtype
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


@dataclass
class Vectors:
    """Vectors with unique ids, sorted by ascending id."""

    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, width: int | None = None) -> "Vectors":
        """Build from an Arrow table, deduplicating by id and keeping the lexicographically smallest vector."""
        ids = table["vec_id"].to_numpy()
        matrix = as_matrix(table["embedding"], width)
        unique_ids, first_indices = np.unique(ids, return_index=True)
        if len(unique_ids) < len(ids):
            order = np.lexsort(matrix.T[::-1])
            first_indices = order[np.unique(ids[order], return_index=True)[1]]
        return cls(unique_ids, matrix[first_indices])


def top_k_per_query(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Sort the arrays and keep the ``k`` highest scores per query. Ties go to the smaller vector id."""
    order = np.lexsort((vec_ids, -scores, query_ids))
    top_indices = order[positions_within_runs(query_ids[order]) < k]
    return query_ids[top_indices], vec_ids[top_indices], scores[top_indices]


def positions_within_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its run of equal values. The input must be sorted."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)


def to_hits_table(
    batches: list[tuple[np.ndarray, ...]], score_type: np.dtype
) -> pa.Table:
    """Concatenate batches of query ids, vector ids and scores into one Arrow table."""
    empty_batch = (
        np.empty(0, np.int64),
        np.empty(0, np.int64),
        np.empty(0, score_type),
    )
    return pa.table(
        [np.concatenate(column) for column in zip(empty_batch, *batches)],
        ["query_id", "vec_id", "score"],
    )
