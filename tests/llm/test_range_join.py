import math

import numpy as np
import pytest

from ordermill.llm import queries
from ordermill.llm.range_join import PartitioningConfig, find_embedding_duplicates
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import (
    create_embeddings_df,
    connected_components,
    read_exported_rows,
    with_conflicting_columns,
)


def brute_force_clusters(rows, min_cosine):
    ids = [row[0] for row in rows]
    matrix = np.array([row[1] for row in rows])
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) & ~np.eye(
        len(ids), dtype=bool
    )
    cluster_ids = connected_components(
        ids, ((ids[a], ids[b]) for a, b in np.argwhere(adjacency))
    )
    return [
        (vec_id, int(degree), cluster_ids[vec_id], cluster_ids[vec_id] == vec_id)
        for vec_id, degree in zip(ids, adjacency.sum(axis=1))
    ]


@pytest.mark.parametrize(("width", "min_cosine"), [(3, 0.995), (6, 0.95), (64, 0.3)])
def test_counts_each_edge_once_across_cells_and_blocks(spark, width, min_cosine):
    rng = np.random.default_rng(width)
    random_vectors = rng.normal(size=(600, width)) * rng.uniform(0.01, 100, (600, 1))
    dense_cluster = random_vectors[0] * (1 + rng.normal(0, 0.2, (200, width)))
    matrix = rng.permutation(
        np.vstack([random_vectors, dense_cluster, [random_vectors[1]] * 400])
    )
    rows = list(enumerate(matrix.tolist()))
    result_df = find_embedding_duplicates(
        create_embeddings_df(spark, rows), min_cosine, PartitioningConfig(block_rows=64)
    )
    assert_same_rows(result_df, brute_force_clusters(rows, min_cosine))


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300, 1e299]),
        (3, [1e-300]),
        (4, [-1.0, 0, 0]),
    ]
    rows += [(None, [1.0, 0.0]), *enumerate(invalid_vectors * 2, start=10)]
    expected = [(1, 3, 1, True)] * 2 + [
        (2, 3, 1, False),
        (3, 3, 1, False),
        (4, 0, 4, True),
    ]
    expected += [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(10, 22)),
    ]
    assert_same_rows(
        find_embedding_duplicates(
            with_conflicting_columns(create_embeddings_df(spark, rows))
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(find_embedding_duplicates(create_embeddings_df(spark, []))) == []
    )


def test_duplicate_embeddings_query_matches_brute_force(spark, small_tables):
    rows = read_exported_rows(small_tables, "embeddings", "vec_id", "embedding")
    assert_same_rows(
        queries.duplicate_embeddings(spark, small_tables),
        brute_force_clusters(rows, 0.95),
    )
