"""Connected components by randomised contraction.

Each iteration merges every node into the lowest-hash node among itself and its neighbours. The graph
is expected to shrink by a constant factor per iteration whatever its shape, so even a long chain
needs only O(log n) iterations. See Bögeholz, Brand and Todor, "In-database connected component
analysis" (ICDE 2020).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import join_dimension
from ordermill.sources.workspace import materialize, supersede


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph, given as two columns of non-null node ids.

    Returns ``node``, ``component`` (the component's smallest node id) and ``size`` for each node
    that has an edge to another node.
    """
    edges = materialize(_simplify_edges(edge_list.toDF("node", "other")), "edges")
    merge_history = []
    while not edges.isEmpty():
        merges = materialize(
            _select_merge_targets(edges, seed=len(merge_history)), "merges"
        )
        merge_history.append(merges)
        edges = supersede(edges, _contract_edges(edges, merges), "edges")

    # Resolve roots in reverse, so each join is only as large as the graph was in that iteration.
    roots = edges.toDF("node", "root")
    for merges in reversed(merge_history):
        joined = join_dimension(merges, roots.withColumnRenamed("node", "into"), "into")
        roots = joined.select("node", F.coalesce("root", "into").alias("root"))
    roots = materialize(roots, "roots")
    labels = roots.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_dimension(roots, labels, "root").drop("root")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("node", "other").alias("node"), F.greatest(
        "node", "other"
    ).alias("other")
    return edges.where(F.col("node") != F.col("other")).select(*endpoints).distinct()


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def hash_priority(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"), F.col(endpoint).alias("id")
        )

    candidates = edges.select(
        F.least(hash_priority("node"), hash_priority("other")).alias("ticket"),
        F.explode(F.array("node", "other")).alias("node"),
    )
    return candidates.groupBy("node").agg(F.min("ticket")["id"].alias("into"))


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    for endpoint in ("node", "other"):
        joined = join_dimension(
            edges, merges.withColumnRenamed("node", endpoint), endpoint
        )
        edges = joined.withColumn(endpoint, F.col("into")).drop("into")
    return _simplify_edges(edges)
