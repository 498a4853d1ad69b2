"""Recommend products based on what other customers bought just before or after the same items.

The model is a Markov chain over each customer's purchases, smoothed by absolute discounting and
interpolated with overall popularity (Ney, Essen and Kneser, 1994). It trains on consecutive
purchases, so its cost is linear in the number of orders rather than quadratic in history length.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators import windows
from ordermill.operators.dedup import top_k_per_key
from ordermill.operators.joins import join_dimension, union_by_name
from ordermill.operators.skew import detect_hot_keys, get_task_count
from ordermill.sources.workspace import materialize, supersede

TASK_ROWS_SETTING = "spark.ordermill.candidatesPerTask"
DEFAULT_TASK_ROWS = 500_000

# Pseudocount added to each product's transitions, so low-support rules do not get high confidence.
_DOUBT = 5
# The weight of a product's popularity; the weights of a customer's purchases add up to about 1.
_POPULARITY_WEIGHT = 0.6
_DEEPENING = 4
_LANES_PER_TASK = 8


def recommend_products(curated: DataFrame, places: int = 10) -> DataFrame:
    """Return the top ``places`` unpurchased products each customer is most likely to order next.

    A product's ``score`` is its weighted popularity plus the recency-weighted confidence of each
    association rule (link) from one of the customer's purchases to it. The threshold algorithm of
    Fagin, Lotem and Naor (2003) gives the same result as scoring the whole catalogue with all links:
    links and best sellers are scanned in rank order, only until no unscanned product can enter the
    customer's top k. A hot product's buyers are therefore joined to few of its links.

    Candidates are generated and summed in tasks of about ``spark.ordermill.candidatesPerTask`` rows.
    """
    weight = 1 / (F.col("recency") * (F.log("purchases") + 1))
    purchases = materialize(
        _build_purchase_history(curated).withColumn("weight", weight), "purchases"
    )
    popularity = materialize(_rank_by_popularity(purchases), "chart")
    targets = popularity.selectExpr("product_id AS target", "popularity")
    links = materialize(
        join_dimension(_build_association_rules(purchases), targets, "target"), "links"
    )

    scored, depth = [], 3 * places
    while True:
        fanout = materialize(_compute_fanout(purchases, links, depth), "reach")
        history = materialize(_with_score_bounds(purchases, fanout), "reading")
        scanned_links = links.where(F.col("link_place") <= depth)
        partial_scores = materialize(
            _compute_partial_scores(history, scanned_links, fanout, popularity, places),
            "candidates",
        )
        candidates = supersede(
            partial_scores,
            _contenders(partial_scores, history, popularity, places),
            "contenders",
        )
        unresolved = materialize(
            _find_unresolved_customers(candidates, depth), "unsettled"
        )
        resolved = candidates.join(unresolved, "customer_id", "left_anti")
        scored.append(
            _compute_full_scores(
                resolved, history, links.where(F.col("link_place") > depth)
            )
        )
        if unresolved.isEmpty():
            break
        purchases = materialize(
            purchases.join(unresolved, "customer_id", "left_semi"), "purchases"
        )
        depth *= _DEEPENING
    order = [F.desc("score"), "product_id"]
    top_k = top_k_per_key(
        union_by_name(*scored), ["customer_id"], order, places, "recommendation_rank"
    )
    return top_k.select("customer_id", "recommendation_rank", "product_id", "score")


def _score(link_score: Column, popularity: Column | None = None) -> Column:
    return link_score + _POPULARITY_WEIGHT * (
        F.col("popularity") if popularity is None else popularity
    )


def _get_rows_per_task(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def _repartition_by_candidates(
    rows: DataFrame, num_candidates: int, *keys: str
) -> DataFrame:
    """Repartition by candidate count, since Spark sizes tasks by input bytes and ignores fan-out."""
    num_partitions = max(
        get_task_count(rows.sparkSession),
        math.ceil(num_candidates / _get_rows_per_task(rows)),
    )
    return rows.repartition(num_partitions, *keys)


def _compute_fanout(purchases: DataFrame, links: DataFrame, depth: int) -> DataFrame:
    """Count the ``candidates`` each linked product generates for its buyers up to ``depth``.

    ``lanes`` is the salt bucket count. ``unread`` is the confidence of the first unscanned link.
    """
    link_rank = F.col("link_place")
    link_stats = links.groupBy("product_id").agg(
        F.count_if(link_rank <= depth).alias("read"),
        F.max(F.when(link_rank == depth + 1, F.col("confidence"))).alias("unread"),
    )
    num_candidates = F.col("read") * F.col("count")
    num_buckets = F.ceil(
        num_candidates * _LANES_PER_TASK / _get_rows_per_task(purchases)
    )
    return link_stats.join(
        purchases.groupBy("product_id").count(), "product_id"
    ).select(
        "product_id",
        "unread",
        num_candidates.alias("candidates"),
        num_buckets.alias("lanes"),
    )


def _with_score_bounds(purchases: DataFrame, fanout: DataFrame) -> DataFrame:
    """Add each purchase's salt (``lane``) and its maximum score from an unscanned link (``slack``)."""
    new_columns = {
        "slack": _to_decimal(F.col("weight") * F.zeroifnull("unread")),
        "lane": F.pmod(F.xxhash64("customer_id"), F.col("lanes")),
    }
    history = join_dimension(purchases, fanout, "product_id").withColumns(new_columns)
    return history.select(
        "customer_id", "product_id", "recency", "purchases", "weight", *new_columns
    )


def _compute_partial_scores(
    history: DataFrame,
    links: DataFrame,
    fanout: DataFrame,
    popularity: DataFrame,
    places: int,
) -> DataFrame:
    """Sum the partial link score (``pull``) and used slack (``spent``) per unpurchased candidate."""
    num_linked = fanout.agg(F.sum("candidates")).first()[0] or 0
    num_purchases, num_customers, max_purchases = history.agg(
        F.count("*"),
        F.count_if(F.col("recency") == 1),
        F.zeroifnull(F.max("purchases")),
    ).first()
    join_keys = ["product_id", "lane"]
    all_salts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("lanes") - 1))
    links = join_dimension(links, fanout, "product_id", how="inner").withColumn(
        "lane", all_salts
    )
    linked = _repartition_by_candidates(history, num_linked, *join_keys).join(
        _repartition_by_candidates(links, num_linked, *join_keys), join_keys
    )
    linked = linked.select(
        "customer_id",
        F.col("target").alias("product_id"),
        "popularity",
        _to_decimal(F.expr("weight * confidence")).alias("pull"),
        F.col("slack").alias("spent"),
    )
    best_sellers = materialize(
        popularity.where(F.col("chart_place") <= max_purchases + places), "best-sellers"
    )
    num_popular = num_purchases + places * num_customers
    buyers = _repartition_by_candidates(history, num_popular, "customer_id", "recency")
    popular = join_dimension(
        _get_popular_candidates(buyers, places),
        best_sellers,
        "chart_place",
        how="inner",
    )
    purchased = history.select("customer_id", "product_id", F.lit(True).alias("owned"))
    candidates = union_by_name(linked, popular.drop("chart_place"), purchased)
    sums = (F.zeroifnull(F.sum(name)).alias(name) for name in ("pull", "spent"))
    return (
        _repartition_by_candidates(
            candidates,
            num_linked + num_popular + num_purchases,
            "customer_id",
            "product_id",
        )
        .groupBy("customer_id", "product_id")
        .agg(
            *sums,
            F.max("popularity").alias("popularity"),
            F.count("owned").alias("owned"),
        )
        .where(F.col("owned") == 0)
        .drop("owned")
    )


def _contenders(
    partial_scores: DataFrame, history: DataFrame, popularity: DataFrame, places: int
) -> DataFrame:
    """Keep candidates that could reach the top k, flagging whether an unseen product could too."""
    lower_bounds = partial_scores.select(
        "customer_id", _score(F.col("pull")).alias("bar")
    )
    top_k = top_k_per_key(
        lower_bounds, ["customer_id"], [F.desc("bar")], places, "place"
    )
    bounds = history.groupBy("customer_id").agg(
        F.sum("slack").alias("slack"),
        (F.max("purchases") + places + 1).alias("chart_place"),
    )
    max_unseen_score = _score(F.col("slack"), F.zeroifnull("popularity")).alias(
        "best_unseen"
    )
    bounds = join_dimension(bounds, popularity, "chart_place").select(
        "customer_id", "slack", max_unseen_score
    )
    bounds = bounds.join(top_k.where(F.col("place") == places), "customer_id", "left")
    threshold = F.zeroifnull("bar")
    is_unresolved = ((F.col("slack") > 0) & (F.col("best_unseen") >= threshold)).alias(
        "is_open"
    )
    return (
        join_dimension(partial_scores, bounds, "customer_id")
        .where(_score(F.col("pull") + F.col("slack") - F.col("spent")) >= threshold)
        .select(
            "customer_id", "product_id", "pull", "popularity", "slack", is_unresolved
        )
    )


def _find_unresolved_customers(candidates: DataFrame, depth: int) -> DataFrame:
    """Return customers for whom a deeper scan is required, or cheaper than scoring all candidates."""
    exceeds_limit = (F.count("*") > depth) & (F.max("slack") > 0)
    flagged = candidates.groupBy("customer_id").agg(
        (F.max("is_open") | exceeds_limit).alias("reads_on")
    )
    return flagged.where("reads_on").select("customer_id")


def _compute_full_scores(
    candidates: DataFrame, history: DataFrame, unscanned_links: DataFrame
) -> DataFrame:
    """Compute each candidate's final score by adding the unscanned links that target it."""
    targets = candidates.select("customer_id", F.col("product_id").alias("target"))
    lookup_pairs = history.where(F.col("slack") > 0).join(targets, "customer_id")
    remaining = join_dimension(
        lookup_pairs, unscanned_links, "product_id", "target", how="inner"
    ).select(
        "customer_id",
        F.col("target").alias("product_id"),
        _to_decimal(F.expr("weight * confidence")).alias("pull"),
    )
    score = _score(F.sum("pull"), F.max("popularity")).alias("score")
    return (
        union_by_name(candidates, remaining)
        .groupBy("customer_id", "product_id")
        .agg(score)
    )


def _to_decimal(fraction: Column) -> Column:
    """Cast to decimal so that sums are order-independent and ties are deterministic."""
    return fraction.cast("decimal(8,7)")


def _build_purchase_history(curated: DataFrame) -> DataFrame:
    """Rank each customer's products by 1-based ``recency``, with the next purchase in ``followed``."""
    epoch_seconds = F.coalesce(
        F.unix_seconds("order_timestamp"), F.unix_date("order_date") * 86_400.0
    )
    orders = curated.dropna(subset=["customer_id", "product_id"])
    ranked = windows.apply_group_windows(
        orders.groupBy("customer_id", "product_id").agg(
            F.min(epoch_seconds).alias("moment")
        ),
        detect_hot_keys(orders, "customer_id"),
        [F.desc("moment"), F.desc("product_id")],
        recency=windows.row_number(),
        purchases=windows.group_sum(F.lit(1)),
        followed=windows.previous_row("product_id"),
    )
    return ranked.withColumn("followed", F.col("followed.product_id")).drop("moment")


def _rank_by_popularity(purchases: DataFrame) -> DataFrame:
    """Rank products by ``popularity``, their share of all purchases."""
    ranked = windows.apply_global_windows(
        purchases.groupBy("product_id").count(),
        [F.desc("count"), "product_id"],
        chart_place=windows.row_number(),
        total=windows.group_sum(F.col("count")),
    )
    return ranked.selectExpr("product_id", "chart_place", "count / total AS popularity")


def _build_association_rules(purchases: DataFrame) -> DataFrame:
    """Return one rule per product and ``target``, ranked by ``confidence`` within each product."""
    forward = purchases.dropna(subset="followed").selectExpr(
        "product_id", "followed AS target"
    )
    transitions = forward.union(forward.select("target", "product_id"))
    transition_counts = materialize(
        transitions.groupBy("product_id", "target").count(), "steps"
    )
    ranked = windows.apply_group_windows(
        transition_counts,
        detect_hot_keys(transition_counts, "product_id"),
        [F.desc("count"), "target"],
        link_place=windows.row_number(),
        steps=windows.group_sum(F.col("count")),
    )
    confidence = ((F.col("count") - 1) / (F.col("steps") + _DOUBT)).alias("confidence")
    return ranked.select("product_id", "target", "link_place", confidence).where(
        "confidence > 0"
    )


def _get_popular_candidates(purchases: DataFrame, places: int) -> DataFrame:
    """Generate enough popularity ranks per customer to cover ``places`` unpurchased products."""
    end_rank = F.col("recency") + places
    start_rank = F.when(F.col("recency") == 1, 1).otherwise(end_rank)
    return purchases.select(
        "customer_id", F.explode(F.sequence(start_rank, end_rank)).alias("chart_place")
    )
