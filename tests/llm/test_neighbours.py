import math

import numpy as np
import pytest

from ordermill.llm import queries
from ordermill.llm.kmeans_tree import KMeansTree
from ordermill.llm.neighbours import IndexSettings, TreeIndex, nearest_neighbours
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import (
    create_embeddings_df,
    read_exported_rows,
    with_conflicting_columns,
)


def compute_recall(results, rows, k):
    """Validate ranks and scores, and return recall@k against an exact search."""
    ids = np.array([row[0] for row in rows])
    matrix = np.array([row[1] for row in rows])
    results, hits = sorted(collect_rows(results)), []
    for query_id, query in zip(ids[ids % 20 == 0], matrix[ids % 20 == 0]):
        scores = dict(
            zip(ids[ids != query_id], (matrix * query).sum(axis=1)[ids != query_id])
        )
        neighbours = [row[1:] for row in results if row[0] == query_id]
        assert [rank for rank, _, _ in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(neighbours, key=lambda row: (-row[2], row[1]))
        assert all(
            score == pytest.approx(scores[vec_id], rel=1e-12)
            for _, vec_id, score in neighbours
        )
        exact_top_k = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        hits += [vec_id in exact_top_k for _, vec_id, _ in neighbours]
    return np.mean(hits)


def test_best_bins_visits_each_leaf_once_starting_near_query():
    rng = np.random.default_rng(0)
    points = rng.permutation(
        np.repeat(np.eye(8), 50, axis=0) + rng.normal(0, 0.01, (400, 8))
    )
    tree = KMeansTree(points, leaf_points=30, branching=3)
    visit_order = list(tree.best_bins(points[0]))
    assert sorted(visit_order) == list(range(tree.leaves))
    assert tree.leaves_of(points[:1])[0] in visit_order[:4]


def test_clustered_vectors_need_few_visits_despite_skew(spark):
    rng = np.random.default_rng(1)
    clustered = np.repeat(rng.normal(size=(40, 16)), 50, axis=0) + rng.normal(
        0, 0.2, (2000, 16)
    )
    matrix = rng.permutation(np.vstack([clustered, [clustered[0]] * 1000]))
    rows = list(enumerate(matrix.tolist()))
    embeddings_df = create_embeddings_df(spark, rows)
    queries_df = embeddings_df.where("vec_id % 20 = 0")
    index = TreeIndex(embeddings_df, IndexSettings(1000, 8, 60))
    calibration = index.calibrate(queries_df, k=10, recall=0.95, trials=64)
    assert calibration.recall >= 0.95 and calibration.visits < 40
    assert (
        compute_recall(index.search(queries_df, 10, calibration.visits), rows, 10)
        >= 0.9
    )


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [(0, [1.0, 2.0]), (5, [1.0, 1.0])] * 2 + [(7, [3.0]), (9, [-1.0, 0, 4.0])]
    embeddings_df = with_conflicting_columns(
        create_embeddings_df(
            spark, [*rows, (None, [9.0]), *enumerate(invalid_vectors, start=20)]
        )
    )
    result_df = nearest_neighbours(
        embeddings_df.where("vec_id % 20 = 0"), embeddings_df, k=20
    )
    assert_same_rows(
        result_df, [(0, 1, 5, 3.0), (0, 2, 5, 3.0), (0, 3, 7, 3.0), (0, 4, 9, -1.0)]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    embeddings_df = create_embeddings_df(spark, rows)
    assert (
        collect_rows(
            nearest_neighbours(
                embeddings_df.where("vec_id % 20 = 0"), embeddings_df, k=3
            )
        )
        == []
    )


def test_embedding_neighbours_query_meets_recall_target(spark, large_tables):
    rows = read_exported_rows(large_tables, "embeddings", "vec_id", "embedding")
    assert (
        compute_recall(queries.embedding_neighbours(spark, large_tables), rows, 20)
        >= 0.9
    )
