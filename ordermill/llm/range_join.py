"""Near-duplicate detection for embeddings, using an exact metric range join.

For unit vectors, a cosine threshold is equivalent to a Euclidean radius. Each vector's home cell is
the Voronoi cell of its nearest pivot. The segment between two vectors in different cells crosses
the hyperplane separating those cells, so by the triangle inequality their distances to it sum to at
most their distance to each other: if they match, one lies within half the radius of the hyperplane.
Each vector is therefore replicated to every cell whose separating hyperplane is that close, and
cells are joined independently. The choice of pivots affects only the cost, never the result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm import vectors
from ordermill.llm.components import (
    find_connected_components,
    union_components,
    with_components,
)
from ordermill.llm.ragged import RaggedArray
from ordermill.llm.tasks import map_batches, map_groups
from ordermill.llm.tiles import TileSides, assign_tiles
from ordermill.operators.joins import join_dimension
from ordermill.sources.workspace import materialize

_DIGEST_FIELD = "digest struct<high: long, low: long>"
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class PartitioningConfig:
    """Settings for partitioning vectors into cells.

    Pivots are fitted on at most ``sample_rows`` rows. Cells are joined in tiles of ``block_rows``
    rows per side.
    """

    max_pivots: int = 4096
    sample_rows: int = 32_768
    block_rows: int = 4096

    def pivot_count(self, n_rows: int) -> int:
        """Return the number of pivots, which grows with the square root of the row count.

        More pivots mean fewer comparisons but more replication.
        """
        return min(self.max_pivots, 2 + math.isqrt(n_rows) // 8)


def find_embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    config: PartitioningConfig = PartitioningConfig(),
) -> DataFrame:
    """Match rows whose ``embedding`` cosine similarity is >= ``min_cosine``, in double precision.

    Each row gets ``vec_id``, ``n_links`` (the number of other rows it matches directly),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether that is its
    own id). Identical vectors are deduplicated before the join, and tiles return only counts and
    spanning edges, so no cluster is expanded into all its pairs.

    A row matches nothing and is kept if its id is null, or its vector is null, zero or contains a
    null or non-finite element. Shorter vectors are treated as zero-padded. Repeated rows count as
    ordinary duplicates, and rows that share an id share a component. Other columns are ignored.
    Empty input produces an empty result.
    """
    digest_halves = (
        F.xxhash64(F.lit(half), "vector").alias(half) for half in ("high", "low")
    )
    rows = vectors.select_ids_and_vectors(embeddings)
    rows = rows.withColumn(
        "digest", F.when(F.col("vector").isNotNull(), F.struct(*digest_halves))
    )
    representatives = (
        rows.dropna(subset="vector")
        .groupBy("digest")
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
    )
    representatives = materialize(representatives, "vectors")
    matches = materialize(_join_cells(representatives, min_cosine, config), "matches")

    representative_ids = representatives.select(
        "digest", F.col("id").alias("first"), "copies"
    )
    members = materialize(
        join_dimension(rows.drop("vector"), representative_ids, "digest"), "members"
    )
    labels = find_connected_components(
        matches.select("id", "root").union(members.select("id", "first"))
    )
    match_counts = matches.groupBy("digest").agg(F.sum("links").alias("others"))
    return with_components(
        join_dimension(members, match_counts, "digest"), labels
    ).select(
        F.col("id").alias("vec_id"),
        (F.zeroifnull(F.col("copies") - 1) + F.zeroifnull("others")).alias("n_links"),
        F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"),
    )


def _join_cells(
    representatives: DataFrame, min_cosine: float, config: PartitioningConfig
) -> DataFrame:
    """Self-join each cell, returning every matched vector's match count and root per tile."""
    sample = vectors.draw_sample(representatives, config.sample_rows)
    unit_vectors = (
        vectors.normalize_rows(sample.matrix) if len(sample.ids) else np.ones((1, 1))
    )
    pivots = representatives.sparkSession.sparkContext.broadcast(
        vectors.kmeans(unit_vectors, config.pivot_count(sample.population))
    )
    radius = math.sqrt(max(0.0, 2 - 2 * min_cosine))

    def add_cell_columns(batch: pa.RecordBatch) -> dict:
        home_cells, replica_cells = _assign_cells(batch["vector"], pivots.value, radius)
        columns = dict(zip(batch.column_names, batch.columns))
        return {**columns, "home": home_cells, "visits": replica_cells.to_arrow()}

    schema = f"{representatives.schema.toDDL()}, home int, visits array<int>"
    assigned = materialize(
        map_batches(representatives, add_cell_columns, schema), "cells"
    )
    is_home_cell = F.col("cell") == F.col("home")
    replicated = assigned.withColumn(
        "cell", F.explode(F.array_prepend("visits", F.col("home")))
    )
    replicated = replicated.withColumns(
        {
            "is_core": is_home_cell,
            "visits": F.when(is_home_cell, F.col("visits")).otherwise(F.array()),
        }
    )
    return map_groups(
        assign_tiles(replicated, "cell", F.lit(1), config.block_rows),
        "tile",
        lambda tile: _join_tile(tile, min_cosine),
        f"{_DIGEST_FIELD}, id long, links long, root long",
    )


def _assign_cells(
    batch: pa.ListArray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, RaggedArray]:
    """Return each vector's home cell and the other cells it must be replicated to."""
    unit_vectors = vectors.normalize_rows(vectors.to_matrix(batch))
    n_dims = min(unit_vectors.shape[1], pivots.shape[1])
    squared_norms = (pivots**2).sum(axis=1)
    home_cells = []
    replica_cells = RaggedArray.from_lists([], np.int64)
    for chunk in vectors.split_row_chunks(unit_vectors, len(pivots)):
        squared_distances = (
            1 + squared_norms - 2 * chunk[:, :n_dims] @ pivots[:, :n_dims].T
        )
        nearest = squared_distances.argmin(axis=1)
        pivot_distances = np.sqrt(
            np.maximum(
                squared_norms[nearest, None]
                + squared_norms
                - 2 * pivots[nearest] @ pivots.T,
                0,
            )
        )
        excess = squared_distances - squared_distances.min(axis=1, keepdims=True)
        # The distance to the separating hyperplane is excess / (2 * pivot_distances).
        is_near = excess <= radius * pivot_distances + _ROUNDING_TOLERANCE
        is_near[np.arange(len(chunk)), nearest] = False
        home_cells.append(nearest)
        replica_cells = replica_cells.followed_by(
            RaggedArray.from_lengths(is_near.nonzero()[1], is_near.sum(axis=1))
        )
    return np.concatenate(home_cells), replica_cells


def _join_tile(tile: pa.RecordBatch, min_cosine: float) -> dict:
    sides = TileSides.of(tile)
    unit_vectors = vectors.normalize_rows(vectors.to_matrix(tile["vector"]))
    ids, copies, home_cells = (
        tile[name].to_numpy() for name in ("id", "copies", "home")
    )
    replica_cells = RaggedArray.from_arrow(tile["visits"])
    replica_keys = replica_cells.owners() << 32 | replica_cells.values
    match_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    right_vectors = unit_vectors[sides.right]
    for chunk in vectors.split_row_chunks(sides.left, len(sides.right)):
        hits = np.nonzero(unit_vectors[chunk] @ right_vectors.T >= min_cosine)
        left, right = chunk[hits[0]], sides.right[hits[1]]
        # Vectors replicated to each other's cells match in both; count only in the higher cell id.
        is_counted_elsewhere = (home_cells[right] > home_cells[left]) & np.isin(
            left << 32 | home_cells[right], replica_keys
        )
        should_count = sides.once(left, right) & ~is_counted_elsewhere
        left = left[should_count]
        right = right[should_count]
        np.add.at(match_counts, left, copies[right])
        np.add.at(match_counts, right, copies[left])
        roots = union_components(roots, left, right)
    matched_rows = np.flatnonzero(match_counts)
    return {
        "digest": tile["digest"].take(matched_rows),
        "id": ids[matched_rows],
        "links": match_counts[matched_rows],
        "root": ids[roots[matched_rows]],
    }
