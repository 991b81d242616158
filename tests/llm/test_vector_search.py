import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows
from tests.llm.helpers import create_df, read_rows, run_duckdb_query
from threatlens.llm import queries, statements
from threatlens.llm.exact_search import (
    ColumnarVectors,
    exact_top_k,
    prune_candidate_pairs,
)
from threatlens.llm.graph_search import build_index, recall, search_index
from threatlens.llm.pruned_graph import NO_NODE, robust_prune

DOUBLES = "vec_id bigint, embedding array<double>"
INTEGERS = "vec_id bigint, embedding array<bigint>"

EDGE_CASE_ROWS = [
    (0, [1.0, 0.0]),
    (0, [1.0, 0.0]),
    (1, [2.0, 0.0]),
    (1, [9.0, 9.0]),
    (2, [2.0]),
    (3, [-1.0, 5.0, 7.0]),
    (4, [0.0, 0.0]),
    (5, None),
    (6, [None, 1.0]),
    (7, [math.nan, 1.0]),
    (8, [-math.inf, 1.0]),
    (None, [3.0, 3.0]),
]


def brute_force_search(vectors, query_ids, k):
    ids = np.array([vec_id for vec_id, _ in vectors])
    matrix = np.array([vector for _, vector in vectors])
    hits = []
    for query_id in query_ids:
        scores = matrix @ matrix[ids == query_id][0]
        top_indices = [
            idx for idx in np.lexsort((ids, -scores)) if ids[idx] != query_id
        ][:k]
        hits += [
            (query_id, rank, ids[idx], scores[idx])
            for rank, idx in enumerate(top_indices, 1)
        ]
    return sorted(hits)


def graph_top_k(asking, candidates, k):
    return search_index(build_index(candidates), asking, k)


def test_exact_search_across_blocks_handles_ties_and_skew(spark):
    matrix = np.random.default_rng(1).integers(-3, 4, (900, 21)) * np.arange(1, 22)
    matrix[::3] = matrix[0]
    vectors = list(enumerate(matrix.tolist()))
    df = create_df(spark, vectors, INTEGERS)
    assert rows(exact_top_k(df, df, 5, block_size=400)) == brute_force_search(
        vectors, range(900), 5
    )


def test_pruning_keeps_exactly_the_pairs_meeting_the_threshold():
    matrix = np.random.default_rng(2).normal(size=(500, 32))
    vectors = ColumnarVectors(matrix, np.arange(32))
    scores = matrix @ matrix.T
    thresholds = np.sort(scores, axis=1)[:, -5]
    pairs = prune_candidate_pairs(vectors, vectors, slice(0, 500), thresholds)
    assert set(zip(*pairs)) == set(zip(*np.nonzero(scores >= thresholds[:, None])))


def test_integer_scores_are_exact_beyond_double_precision(spark):
    df = create_df(
        spark,
        [(0, [2**30, 1]), (1, [2**30, 0]), (2, [2**30, 1]), (3, [-(2**40), 0])],
        INTEGERS,
    )
    expected = [(0, 1, 2, 2**60 + 1), (0, 2, 1, 2**60), (0, 3, 3, 1 - 2**63)]
    assert rows(exact_top_k(df.filter("vec_id = 0"), df, 3)) == expected


@pytest.mark.parametrize(
    "search, zero_vector", [(exact_top_k, [(4, 0.0)]), (graph_top_k, [])]
)
def test_search_handles_edge_cases_and_empty_input(spark, search, zero_vector):
    df = create_df(spark, EDGE_CASE_ROWS, DOUBLES).withColumns(
        dict.fromkeys(["block", "tile", "score"], F.lit("clash"))
    )
    hits = [(1, 2.0), (2, 2.0), *zero_vector, (3, -1.0)]
    query_df = df.filter("vec_id = 0 OR vec_id > 4 OR vec_id IS NULL")
    assert rows(search(query_df, df, 20)) == [
        (0, rank, *hit) for rank, hit in enumerate(hits, 1)
    ]
    assert (
        rows(search(df, df.filter("false"), 20))
        == rows(search(df.filter("false"), df, 20))
        == []
    )


def test_relaxed_pruning_keeps_diverse_edges():
    points = np.array([[0, 0], [1, 0], [2, 0], [-3, 0], [20, 0]], np.float32)
    candidates = np.array([[4, 3, 2, 1, NO_NODE]])
    assert robust_prune(points, np.array([0]), candidates, 4, alpha=1.0).tolist() == [
        [3, 1]
    ]
    assert robust_prune(points, np.array([0]), candidates, 4, alpha=1.2).tolist() == [
        [4, 3, 1]
    ]
    assert robust_prune(points, np.array([0]), candidates, 1, alpha=1.2).tolist() == [
        [1]
    ]


@pytest.mark.parametrize("shape", ["sphere", "mixed lengths", "clusters and copies"])
def test_saved_index_contains_all_vectors_and_meets_recall_target(
    spark, tmp_path, shape
):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(3000, 48))
    if shape == "mixed lengths":
        matrix *= rng.lognormal(size=(3000, 1))
    if shape == "clusters and copies":
        matrix = matrix[rng.integers(0, 12, 3000)] + 0.1 * matrix
        matrix[::3] = matrix[0]
    df = create_df(spark, list(enumerate(matrix.tolist())), DOUBLES)
    build_index(df, shard_size=1500).write.parquet(str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    query_df = df.filter("vec_id % 20 = 0")
    assert rows(index_df.select(F.explode("vec_ids"))) == [
        (vec_id,) for vec_id in range(3000)
    ]
    assert (
        recall(
            search_index(index_df, query_df, 20, block_size=100),
            exact_top_k(query_df, df, 20),
        )
        >= 0.9
    )


def test_exact_neighbours_query_matches_reference_sql(spark, data_dir):
    expected = run_duckdb_query(data_dir, "embeddings", statements.EXACT_NEIGHBOURS_SQL)
    assert_same_rows(queries.exact_neighbours(spark, data_dir), expected)


def test_approximate_neighbours_query_meets_recall_target_with_exact_scores(
    spark, data_dir
):
    vectors = read_rows(data_dir, "embeddings", "vec_id", "embedding")
    vectors_by_id = dict(vectors)
    actual = rows(queries.approximate_neighbours(spark, data_dir))
    expected_pairs = {
        (query_id, neighbour_id)
        for query_id, _, neighbour_id, _ in brute_force_search(
            vectors, [i for i in vectors_by_id if i % 20 == 0], 20
        )
    }
    assert len(actual) == len(expected_pairs)
    assert sum(
        (query_id, neighbour_id) in expected_pairs
        for query_id, _, neighbour_id, _ in actual
    ) >= 0.95 * len(expected_pairs)
    for query_id, _, neighbour_id, score in actual:
        assert score == pytest.approx(
            np.dot(vectors_by_id[query_id], vectors_by_id[neighbour_id]), abs=1e-14
        )
