"""Near-duplicate detection with MinHash LSH, odd-sketch filtering and exact Jaccard verification.

Documents with identical shingle sets are collapsed into one representative. The members of an LSH
bucket are first compared only with the bucket's leader, which resolves a duplicate cluster of any
size in linear time. If a bucket still spans several connected components, all its cross-component
pairs are then filtered by sketch, tile by tile. No candidate pair is skipped, and only texts that
pass a filter are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.columns import as_row_struct, select_ids_and_texts
from ordermill.llm.components import (
    EDGE_SCHEMA,
    find_connected_components,
    with_components,
)
from ordermill.llm.ragged import RaggedArray
from ordermill.llm.sketches import MinHashConfig, build_shingle_sets
from ordermill.llm.tasks import map_batches, map_groups
from ordermill.llm.tiles import TileSides, assign_tiles
from ordermill.operators.bloom import build_bounded_filter
from ordermill.operators.joins import join_dimension
from ordermill.sources.workspace import materialize, release_materialized, supersede

_FINGERPRINT_SCHEMA = "id long, n_shingles long, n_bytes long, digest binary, keys array<long>, sketch binary"
_SKETCH_BATCH_BYTES = 3 << 20
_BYTES_PER_MEMBER = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching.

    Two texts match if the Jaccard similarity of their ``shingle_words``-word shingle sets is at
    least ``threshold``. Large buckets are compared in blocks of about ``block_bytes`` of text.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    sketching: MinHashConfig = MinHashConfig()
    block_bytes: int = 2 << 20

    def is_met(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs whose Jaccard similarity meets the threshold."""
        return (
            intersection_sizes * self.threshold.denominator
            >= union_sizes * self.threshold.numerator
        )


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if
    that is the row's own id. Whole texts are compared, and the threshold is inclusive. A row with a
    null id, a null text or no words matches nothing and is kept. Rows that share an id count as one
    document, which can match through any of its texts. Other columns are ignored. Empty input
    produces an empty result.
    """
    texts = select_ids_and_texts(docs).withColumnRenamed("doc_id", "id")
    fingerprints = map_batches(
        texts,
        lambda batch: _compute_fingerprints(batch, config),
        _FINGERPRINT_SCHEMA,
        _SKETCH_BATCH_BYTES,
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    comparable = fingerprints.where("n_shingles > 0 AND id IS NOT NULL")
    representatives = comparable.groupBy("digest").agg(
        F.min("id").alias("id"),
        F.max("n_bytes").alias("n_bytes"),
        *(F.first(name).alias(name) for name in ("n_shingles", "keys", "sketch")),
    )
    representatives = materialize(representatives, "classes")
    members = _find_candidate_buckets(representatives)

    def find_edges(groups: DataFrame) -> DataFrame:
        return _find_verified_edges(groups, representatives, texts, config)

    leader_components = find_connected_components(
        find_edges(_build_leader_groups(members))
    )
    cross_edges = find_edges(
        _find_unresolved_buckets(with_components(members, leader_components))
    )
    representative_ids = representatives.select(
        "digest", F.col("id").alias("component")
    )
    exact_match_edges = (
        comparable.select("digest", "id")
        .join(representative_ids, "digest")
        .drop("digest")
    )
    labels = find_connected_components(
        leader_components.union(cross_edges).union(exact_match_edges)
    )
    release_materialized(representatives, members, leader_components)
    return with_components(fingerprints.select("id", "n_shingles"), labels).select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all columns regardless of name.

    Rows that share an id are deduplicated to the one whose text sorts first.
    """
    keep_flags = (
        find_near_duplicates(docs, config).groupBy("doc_id", "kept").count().dropna()
    )
    duplicate_ids = materialize(
        keep_flags.where("NOT kept OR count > 1").drop("count"), "affected"
    )
    rows = docs.select(
        as_row_struct(docs.columns), F.col("doc_id").cast("long").alias("doc_id")
    )
    bloom_filter = build_bounded_filter(duplicate_ids, "doc_id")
    candidates = bloom_filter.possible_members(rows, "doc_id")
    candidates = candidates.join(duplicate_ids.hint("merge"), "doc_id", "left")
    parts = [
        bloom_filter.certain_strangers(rows, "doc_id"),
        candidates.where("kept IS NULL"),
    ]
    if not duplicate_ids.where("kept").isEmpty():
        min_text_row = F.min_by("row", F.struct("row.text")).alias("row")
        parts.append(candidates.where("kept").groupBy("doc_id").agg(min_text_row))
    return reduce(DataFrame.union, (part.select("row.*") for part in parts))


def _compute_fingerprints(batch: pa.RecordBatch, config: SimilarityConfig) -> dict:
    shingle_sets = build_shingle_sets(batch["text"], config.shingle_words)
    band_keys, sketches = config.sketching.sketch(shingle_sets)
    return {
        "id": batch["id"],
        "n_shingles": shingle_sets.lengths,
        "n_bytes": RaggedArray.from_binary(batch["text"], np.uint8).lengths,
        "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
        "keys": list(band_keys),
        "sketch": [sketch.tobytes() for sketch in sketches],
    }


def _find_candidate_buckets(representatives: DataFrame) -> DataFrame:
    """Return the members of non-singleton LSH buckets, with the bucket ``size`` and ``leader``."""
    entries = representatives.select("id", F.posexplode("keys").alias("band", "bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("id").alias("leader"), F.count("*").alias("size")
    )
    candidate_buckets = materialize(buckets.where("size > 1"), "buckets")
    candidates = build_bounded_filter(candidate_buckets, "bucket").possible_members(
        entries, "bucket"
    )
    return supersede(
        candidate_buckets,
        candidates.join(candidate_buckets.hint("merge"), "bucket"),
        "members",
    )


def _build_leader_groups(members: DataFrame) -> DataFrame:
    """Group each leader with the members of all its buckets, marking only the leader as core."""
    pairs = members.select("leader", "id").distinct()
    return pairs.selectExpr(
        "leader AS group",
        "id",
        "0 AS band",
        "id = leader AS is_core",
        "id AS component",
    )


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return buckets with pairs left to compare. Rows outside the largest component are core."""
    component_sizes = members.where("size > 2").groupBy("bucket", "component").count()
    largest = F.max(F.struct("count", "component"))["component"].alias("largest")
    split_buckets = (
        component_sizes.groupBy("bucket")
        .agg(largest, F.count("*").alias("parts"))
        .where("parts > 1")
    )
    is_core = (F.col("component") != F.col("largest")).alias("is_core")
    unresolved = join_dimension(members, split_buckets, "bucket", how="inner")
    return unresolved.select(
        F.col("bucket").alias("group"), "id", "band", is_core, "component"
    )


def _find_verified_edges(
    groups: DataFrame,
    representatives: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Return enough verified edges to connect all near-duplicates within each group."""
    with_sketches = groups.join(representatives.drop("digest").hint("merge"), "id")
    with_sketches = materialize(
        with_sketches.withColumn("keys", F.slice("keys", 1, F.col("band"))), "groups"
    )
    weight = F.col("n_bytes") + _BYTES_PER_MEMBER
    tiles = assign_tiles(with_sketches, "group", weight, config.block_bytes)

    def filter_candidates(tile: pa.RecordBatch) -> dict:
        candidates = tile.take(np.union1d(*_find_candidate_pairs(tile, config)))
        return dict(zip(candidates.column_names, candidates.columns))

    candidates = map_groups(tiles, "tile", filter_candidates, tiles.schema.toDDL())
    candidates = supersede(with_sketches, candidates, "suspects")
    candidate_texts = (
        build_bounded_filter(candidates, "id").possible_members(texts, "id").distinct()
    )
    with_texts = candidates.join(candidate_texts.hint("merge"), "id")
    return map_groups(
        with_texts, "tile", lambda tile: _verify_tile(tile, config), EDGE_SCHEMA
    )


def _find_candidate_pairs(
    tile: pa.RecordBatch, config: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices of unconnected pairs that pass the filters and share no earlier band."""
    sides = TileSides.of(tile)
    minhash_config = config.sketching
    sketches = RaggedArray.from_binary(tile["sketch"], np.uint64).values.reshape(
        len(tile), -1
    )
    estimates = minhash_config.similarities(sketches[sides.left], sketches[sides.right])
    hits = np.nonzero(
        estimates >= minhash_config.lowest_estimate(float(config.threshold))
    )
    left = sides.left[hits[0]]
    right = sides.right[hits[1]]
    sizes = tile["n_shingles"].to_numpy()
    components = tile["component"].to_numpy()
    is_candidate = sides.once(left, right) & (components[left] != components[right])
    is_candidate &= config.is_met(*np.sort([sizes[left], sizes[right]], axis=0))
    left = left[is_candidate]
    right = right[is_candidate]
    for band_keys in (
        RaggedArray.from_arrow(tile["keys"]).values.reshape(len(tile), -1).T
    ):
        is_candidate = band_keys[left] != band_keys[right]
        left = left[is_candidate]
        right = right[is_candidate]
    return left, right


def _verify_tile(tile: pa.RecordBatch, config: SimilarityConfig) -> dict:
    hashes = build_shingle_sets(tile["text"], config.shingle_words)
    shingles, shingle_ids = np.unique(hashes.values, return_inverse=True)
    shingle_sets = RaggedArray(shingle_ids, hashes.offsets)
    sizes = hashes.lengths
    initial = tile["component"].to_numpy()
    components = initial.copy()
    shingle_mask = np.zeros(len(shingles), np.int32)
    left, right = _find_candidate_pairs(tile, config)
    rows, counts = np.unique(left, return_counts=True)
    for row, candidates in zip(rows, RaggedArray.from_lengths(right, counts)):
        candidates = candidates[components[candidates] != components[row]]
        shingle_mask[shingle_sets[row]] = 1
        overlap = shingle_sets.take(candidates).look_up(shingle_mask).reduce()
        shingle_mask[shingle_sets[row]] = 0
        matches = candidates[
            config.is_met(overlap, sizes[row] + sizes[candidates] - overlap)
        ]
        components[np.isin(components, components[matches])] = components[row]
    return {
        "id": initial[components != initial],
        "component": components[components != initial],
    }
