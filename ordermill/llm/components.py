"""Connected components for similarity graphs, which have many small, shallow clusters.

Union-find reduces each bounded group of edges to stars. Between passes, pointer jumping attaches
every node to its grandparent. These are the two star operations of Kiveris et al., "Connected
components in MapReduce and beyond" (2014), so chains also converge in few passes. Edges are never
grouped by parent, so component size is not limited.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.tasks import map_groups
from ordermill.operators.joins import join_dimension
from ordermill.sources.workspace import materialize, supersede

EDGE_SCHEMA = "id long, component long"


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, given the current roots and new edges."""
    roots = roots.copy()
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def find_connected_components(
    edges: DataFrame, links_per_group: int = 1 << 18
) -> DataFrame:
    """Label each ``id`` with its ``component``, the smallest id connected to it.

    ``edges`` has two columns of non-null ids. Ids that are their own component label are omitted.
    """
    stars = materialize(edges.toDF("id", "component").where("id != component"), "links")
    num_groups = max(1, math.ceil(stars.count() / links_per_group))
    stars = supersede(
        stars, _reduce_to_stars(stars, num_groups, "id", "component"), "stars"
    )
    while not _has_converged(stars):
        min_parents = stars.groupBy("id").agg(F.min("component").alias("above"))
        with_grandparents = join_dimension(
            stars, min_parents.withColumnRenamed("id", "component"), "component"
        )
        reparented = with_grandparents.select(
            "id", F.coalesce("above", "component").alias("component")
        )
        stars = supersede(
            stars, _reduce_to_stars(reparented, num_groups, "id"), "stars"
        )
    return stars


def with_components(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``id``."""
    return join_dimension(df, labels, "id").withColumn(
        "component", F.coalesce("component", "id")
    )


def _reduce_to_stars(edges: DataFrame, num_groups: int, *keys: str) -> DataFrame:
    def build_stars(group: pa.RecordBatch) -> dict:
        endpoints = np.stack([group["id"].to_numpy(), group["component"].to_numpy()])
        ids, (left, right) = np.unique(endpoints, return_inverse=True)
        root_ids = ids[union_components(np.arange(len(ids)), left, right)]
        return {"id": ids[root_ids != ids], "component": root_ids[root_ids != ids]}

    grouped = edges.withColumn("group", F.pmod(F.xxhash64(*keys), num_groups))
    return map_groups(grouped, "group", build_stars, EDGE_SCHEMA)


def _has_converged(stars: DataFrame) -> bool:
    """Return True if no id has multiple parents, or both a parent and a child."""
    endpoints = stars.select(
        F.posexplode(F.array("id", "component")).alias("is_parent", "id")
    )
    role_counts = endpoints.groupBy("id").agg(
        (F.sum(1 - F.col("is_parent")) + F.max("is_parent")).alias("n")
    )
    return role_counts.where("n > 1").count() == 0
