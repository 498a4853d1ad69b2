"""Predict order cancellation probability, since gold counts cancelled orders as sales too."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.numbers import is_finite
from ordermill.functions.text import trim_and_lower
from ordermill.plans.sales import filter_sales
from ordermill.sources.workspace import materialize

_OUTPUT_COLUMNS = ("order_id", "order_date", "order_status")
_NUM_HASH_FEATURES = 2**12


def _log_bucket(col_name: str) -> Column:
    value = F.col(col_name)
    return F.when(
        (value > 0) & is_finite(value), F.rint(F.log(value) * 4) / 4
    ).otherwise(0.0)


def _features() -> dict[str, Column]:
    hour = F.pmod(F.floor(F.unix_seconds("order_timestamp") / 3600), F.lit(24))
    return {
        "category": trim_and_lower("category"),
        "hour": hour.cast("string"),
        "log_amount": _log_bucket("order_amount"),
        "log_quantity": _log_bucket("quantity"),
    }


def score_cancellations(curated: DataFrame, scoring_start_date: date) -> DataFrame:
    """Score orders from ``scoring_start_date`` on, training on earlier completed or cancelled ones.

    The model is a logistic regression on category, hour, amount and quantity. Numeric features are
    bucketed so that orders with identical features can be pre-aggregated: the optimiser then
    iterates over a few thousand weighted rows, and the orders are read only once.
    """
    features = _features()
    sales = filter_sales(curated).withColumns(features)
    is_scored = F.col("order_date") >= scoring_start_date
    label = (F.col("order_status") == "cancelled").cast("double").alias("label")
    labelled = sales.where(
        ~is_scored & F.col("order_status").isin("completed", "cancelled")
    )
    training = materialize(labelled.groupBy(*features, label).count(), "training")

    min_label, max_label = training.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        fallback = F.lit(0.5 if min_label is None else min_label).alias(
            "cancel_probability"
        )
        return sales.where(is_scored).select(*_OUTPUT_COLUMNS, fallback)

    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    estimator = LogisticRegression(
        weightCol="count", regParam=1e-3, maxIter=25, tol=1e-4
    )
    model = estimator.fit(hasher.transform(training))
    scored = model.transform(hasher.transform(sales.where(is_scored)))
    return scored.select(
        *_OUTPUT_COLUMNS, vector_to_array("probability")[1].alias("cancel_probability")
    )
