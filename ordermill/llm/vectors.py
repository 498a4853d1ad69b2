"""Shared embedding utilities: validation, matrix conversion, bounded sampling and k-means."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.ragged import RaggedArray
from ordermill.llm.samples import sample_by_hash

_CHUNK_CELLS = 1 << 20


class Sample(NamedTuple):
    """Sampled ids and vectors, with the row count of the source table."""

    ids: np.ndarray
    matrix: np.ndarray
    population: int


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null, non-zero and entirely finite. The result is never null."""
    components = vector.cast("array<double>")
    max_abs = F.greatest(F.array_max(components), -F.array_min(components))
    # array_contains returns null if it finds no NaN but the array contains a null.
    has_no_missing = ~F.array_contains(components, math.nan)
    return (has_no_missing & (max_abs > 0) & (max_abs < math.inf)).eqNullSafe(True)


def select_ids_and_vectors(embeddings: DataFrame) -> DataFrame:
    """Select ``id`` and ``vector``, setting the vector to null if it is invalid or has no id."""
    vector = F.when(
        F.col("vec_id").isNotNull() & is_valid_vector(F.col("embedding")),
        F.col("embedding"),
    )
    return embeddings.select(
        F.col("vec_id").cast("long").alias("id"), vector.alias("vector")
    )


def to_matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padding or truncating them to ``width``."""
    rows = RaggedArray.from_arrow(vectors)
    padded_width = max(width or 1, rows.lengths.max(initial=0))
    matrix = np.zeros((len(rows), padded_width))
    matrix[np.arange(padded_width) < rows.lengths[:, None]] = rows.values
    return matrix[:, :width]


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows, rescaling first to avoid overflow and underflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def split_row_chunks(rows: np.ndarray, num_columns: int) -> list[np.ndarray]:
    """Split rows into chunks to bound the size of matrix products with ``num_columns`` columns."""
    return np.array_split(rows, 1 + len(rows) * num_columns // _CHUNK_CELLS)


def draw_sample(vectors: DataFrame, max_rows: int) -> Sample:
    """Sample at most ``max_rows`` rows of ``id`` and ``vector``, in random order."""
    row_count = vectors.count()
    sample = sample_by_hash(
        vectors.select("id", "vector"), row_count, max_rows
    ).toArrow()
    return Sample(
        sample["id"].to_numpy(), to_matrix(sample["vector"].combine_chunks()), row_count
    )


def nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each point."""
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    chunks = split_row_chunks(points, len(centroids))
    return np.concatenate(
        [(chunk @ centroids.T - half_sq_norms).argmax(axis=1) for chunk in chunks]
    )


def kmeans(points: np.ndarray, k: int, num_iterations: int = 8) -> np.ndarray:
    """Fit up to ``k`` centroids with Lloyd's algorithm.

    The first ``k`` points are the initial centroids, so the points should be in random order.
    """
    centroids = points[:k]
    for _ in range(num_iterations):
        labels = nearest_centroid(points, centroids)
        sizes = np.bincount(labels)
        sums = RaggedArray.from_lengths(
            points[np.argsort(labels, kind="stable")], sizes
        ).reduce()
        centroids = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
