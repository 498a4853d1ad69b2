"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.numbers import is_finite
from ordermill.reports.customers import compute_customer_rfm
from ordermill.sources.workspace import materialize

MEASURES = ("recency_days", "total_orders", "total_sales")


def segment_customers(
    curated: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster the paying customers with k-means.

    All three measures are long-tailed, so each is transformed with ``ln(1 + x)`` and standardised;
    otherwise a few high-spending outliers would dominate the clusters.
    """
    sales = F.col("total_sales")
    paying = compute_customer_rfm(curated).where((sales > 0) & is_finite(sales))
    customers = materialize(paying.select("customer_id", *MEASURES), "customers")

    log_cols = [F.log1p(name) for name in MEASURES]
    stats = customers.select(
        *(F.struct(F.avg(col), F.stddev_pop(col)) for col in log_cols)
    ).first()
    scaled_cols = [
        (col - mean) / stddev for col, (mean, stddev) in zip(log_cols, stats) if stddev
    ]
    if not scaled_cols:
        return customers.withColumn("segment", F.lit(0))

    features_df = customers.withColumn(
        "features", array_to_vector(F.array(*scaled_cols))
    )
    estimator = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    )
    return estimator.fit(features_df).transform(features_df).drop("features")
