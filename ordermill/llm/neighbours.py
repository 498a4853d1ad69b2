"""Approximate nearest neighbour search by inner product, with recall calibrated on the data.

A k-means tree is fitted on a bounded sample, and every row is assigned to one of its leaves.
Neighbouring leaves are stored together in shards. A query is routed once to each shard that holds
any of the leaves it probes, and is compared only with the rows in those leaves.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm import vectors
from ordermill.llm.kmeans_tree import KMeansTree
from ordermill.llm.ragged import RaggedArray
from ordermill.llm.shards import Shards
from ordermill.llm.tasks import map_batches, map_groups
from ordermill.llm.tiles import TileSides, assign_tiles
from ordermill.operators.joins import union_by_name
from ordermill.operators.skew import get_task_count
from ordermill.sources.workspace import materialize

_MIN_LEAF_POINTS = 8
_PROBE_GROWTH_FACTOR = 1.05
_ROUTING_BATCH_BYTES = 64 << 10


@dataclass(frozen=True)
class IndexSettings:
    """The tree is fitted on at most ``sample_rows``; a task searches about ``shard_rows``."""

    sample_rows: int = 65_536
    branching: int = 32
    shard_rows: int = 8192


class Calibration(NamedTuple):
    """The number of leaves to probe per query, and the resulting recall against brute force."""

    visits: int
    recall: float


def nearest_neighbours(
    queries: DataFrame,
    embeddings: DataFrame,
    k: int,
    recall: float = 0.95,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Find each query's approximate top ``k`` rows by inner product, excluding its own id.

    Both tables have ``vec_id`` and ``embedding``. Returns ``query_id``, a 1-based ``rank``,
    ``vec_id`` and the exact ``score`` in double precision. Ties go to the smaller id. A query gets
    fewer than ``k`` rows only if no more are available.

    A row is skipped if its id is null, or its vector is null, zero or contains a null or non-finite
    element. Shorter vectors are treated as zero-padded. Duplicate rows are separate candidates;
    queries are deduplicated by id, keeping the vector that sorts first. Other columns are ignored.
    If either table is empty, so is the result.
    """
    index = TreeIndex(embeddings, settings)
    return index.search(queries, k, index.calibrate(queries, k, recall).visits)


class TreeIndex:
    """A vector index that assigns every valid row of a table to a leaf of a k-means tree."""

    def __init__(
        self, embeddings: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> None:
        rows = vectors.select_ids_and_vectors(embeddings).dropna(subset="vector")
        sample = vectors.draw_sample(rows, settings.sample_rows)
        target_leaves = 1 + 2 * math.isqrt(sample.population)
        leaf_points = max(len(sample.ids) / target_leaves, _MIN_LEAF_POINTS)
        fitted_tree = KMeansTree(sample.matrix, leaf_points, settings.branching)
        self._tree = tree = rows.sparkSession.sparkContext.broadcast(fitted_tree)

        def assign_leaves(batch: pa.RecordBatch) -> dict:
            leaves = tree.value.leaves_of(
                vectors.to_matrix(batch["vector"], tree.value.width)
            )
            return {"id": batch["id"], "vector": batch["vector"], "leaf": leaves}

        indexed = map_batches(rows, assign_leaves, f"{rows.schema.toDDL()}, leaf long")
        indexed = materialize(indexed, "index")
        self._shards = Shards.measure(
            indexed, "leaf", fitted_tree.leaves, F.lit(1), settings.shard_rows
        )
        self._rows = self._shards.assign(indexed, "leaf", F.xxhash64("id"))
        self._block_rows = 2 * settings.shard_rows

    def calibrate(
        self, queries: DataFrame, k: int, recall: float, trials: int = 256
    ) -> Calibration:
        """Increase the probe count until ``recall`` is met with a margin of two standard errors.

        Up to ``trials`` queries are searched by brute force. The leaves of their true neighbours
        then give the recall at any probe count, without searching again.
        """
        unique_queries = _deduplicate_queries(queries)
        sample = vectors.draw_sample(unique_queries, trials)
        tree = self._tree.value
        ground_truth = self._search(
            unique_queries.where(F.col("id").isin(sample.ids.tolist())), k, tree.leaves
        )
        query_ids, leaves = map(
            np.asarray, ground_truth.select("query_id", "leaf").toArrow().columns
        )
        leaf_ranks = [
            np.argsort(list(tree.best_bins(query)))[leaves[query_ids == query_id]]
            for query_id, query in zip(sample.ids, sample.matrix)
            if query_id in query_ids
        ]
        n_probes = 1
        while leaf_ranks and n_probes < tree.leaves:
            recalls = np.array([(ranks < n_probes).mean() for ranks in leaf_ranks])
            if recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= recall:
                return Calibration(n_probes, float(recalls.mean()))
            n_probes = math.ceil(n_probes * _PROBE_GROWTH_FACTOR)
        return Calibration(tree.leaves, 1.0)

    def search(self, queries: DataFrame, k: int, n_probes: int) -> DataFrame:
        """Return each query's top ``k`` rows from its ``n_probes`` best leaves.

        More leaves are probed if those hold too few rows.
        """
        return self._search(_deduplicate_queries(queries), k, n_probes).drop("leaf")

    def _search(self, queries: DataFrame, k: int, n_probes: int) -> DataFrame:
        tree, shards = self._tree, self._shards
        routed = map_batches(
            queries,
            lambda batch: _route_queries(batch, tree.value, shards, k, n_probes),
            f"{queries.schema.toDDL()}, shard long, leaves array<long>",
            _ROUTING_BATCH_BYTES,
        )
        combined = union_by_name(
            materialize(routed, "routes").withColumn("is_core", F.lit(True)),
            self._rows.withColumn("is_core", F.lit(False)),
        )
        candidates = map_groups(
            assign_tiles(
                combined, "shard", F.lit(1), self._block_rows, core_meets_core=False
            ),
            "tile",
            lambda tile: _search_tile(tile, k),
            "query_id long, vec_id long, score double, leaf long",
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rank = F.row_number().over(rank_window)
        ranked = candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score", "leaf"
        )
        return ranked.where(F.col("rank") <= k)


def _deduplicate_queries(queries: DataFrame) -> DataFrame:
    valid_queries = vectors.select_ids_and_vectors(queries).dropna(subset="vector")
    # Fix the partition count: tree traversal costs far more than the input size suggests.
    repartitioned = valid_queries.repartition(
        get_task_count(queries.sparkSession), "id"
    )
    return repartitioned.groupBy("id").agg(F.min("vector").alias("vector"))


def _route_queries(
    batch: pa.RecordBatch, tree: KMeansTree, shards: Shards, k: int, n_probes: int
) -> dict:
    """Return one row per query and target shard, with the leaves to probe in that shard."""
    leaf_sizes, leaves_per_query = shards.weights, []
    for query in vectors.to_matrix(batch["vector"], tree.width):
        ranked_leaves = tree.best_bins(query)
        leaves = list(islice(ranked_leaves, n_probes))
        while leaf_sizes[leaves].sum() <= k and len(leaves) < tree.leaves:
            leaves.append(next(ranked_leaves))
        leaves_per_query.append(leaves)
    probes = RaggedArray.from_lists(leaves_per_query, np.int64)
    probe_shards = shards.of_groups().take(probes.values)
    keys = probes.owners()[probe_shards.owners()] << 32 | probe_shards.values
    route_keys, lengths = np.unique(keys, return_counts=True)
    leaves = RaggedArray.from_lengths(
        probes.values[probe_shards.owners()][np.argsort(keys)], lengths
    )
    return {
        "id": batch["id"].take(route_keys >> 32),
        "vector": batch["vector"].take(route_keys >> 32),
        "shard": route_keys & 0xFFFFFFFF,
        "leaves": leaves.to_arrow(),
    }


def _search_tile(tile: pa.RecordBatch, k: int) -> dict:
    sides = TileSides.of(tile)
    matrix = vectors.to_matrix(tile["vector"])
    ids = tile["id"].to_numpy()
    leaf_ids = tile["leaf"].fill_null(-1).to_numpy()
    rows = sides.right[np.argsort(leaf_ids[sides.right])]
    embeddings = matrix[rows]
    tolerance = 1e-12 * np.abs(embeddings).max(initial=0)
    query_rows, neighbour_rows, scores = [], [], []
    for chunk in vectors.split_row_chunks(sides.left, len(rows)):
        probes = RaggedArray.from_arrow(tile["leaves"].take(chunk))
        products = _leaf_inner_products(
            matrix[chunk], probes, embeddings, leaf_ids[rows]
        )
        products[ids[chunk, None] == ids[rows]] = -np.inf
        for query, approx_scores in zip(chunk, products):
            cutoff = (
                np.partition(approx_scores, -k)[-k]
                if len(approx_scores) > k
                else -np.inf
            )
            cutoff -= tolerance * np.abs(matrix[query]).sum()
            candidates = rows[(approx_scores >= cutoff) & (approx_scores > -np.inf)]
            # Matmul rounding depends on row position. Rescore so that equal vectors tie exactly.
            exact_scores = (matrix[candidates] * matrix[query]).sum(axis=1)
            top_k = np.lexsort((ids[candidates], -exact_scores))[:k]
            query_rows += [query] * len(top_k)
            neighbour_rows += candidates[top_k].tolist()
            scores += exact_scores[top_k].tolist()
    return {
        "query_id": ids[query_rows],
        "vec_id": ids[neighbour_rows],
        "score": scores,
        "leaf": leaf_ids[neighbour_rows],
    }


def _leaf_inner_products(
    queries: np.ndarray, probes: RaggedArray, embeddings: np.ndarray, leaves: np.ndarray
) -> np.ndarray:
    """Compute inner products with embeddings sorted by leaf; unprobed leaves score ``-inf``."""
    products = np.full((len(queries), len(embeddings)), -np.inf)
    probe_queries = probes.owners()
    for leaf, start, size in zip(
        *np.unique(leaves, return_index=True, return_counts=True)
    ):
        query_rows = probe_queries[probes.values == leaf]
        leaf_rows = slice(start, start + size)
        products[query_rows, leaf_rows] = queries[query_rows] @ embeddings[leaf_rows].T
    return products
