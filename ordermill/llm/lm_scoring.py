"""Score documents by likelihood under a subword lattice model and a word-count baseline.

Pieces never cross word boundaries, so a text's marginal probability is the product of its word
marginals and the end-of-text probability. Each distinct word is therefore scored only once. A
bounded set of frequent words is broadcast, so that hot keys do not skew the join for the rest.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.columns import text_or_empty
from ordermill.llm.lattice import Lattices, PieceModel
from ordermill.llm.tasks import map_batches
from ordermill.llm.words import split_words
from ordermill.sources.workspace import materialize, supersede

_LATTICE_BYTES = 256 << 10
_LONGEST_BROADCAST_WORD = 64
_SUM_COLUMN_TYPES = {"n_known": "long", "base_score": "double", "score": "double"}


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for fitting piece probabilities to the training texts. The set of pieces is fixed.

    Training runs ``steps`` iterations of expectation maximisation. The vocabulary's scores are both
    the initial values and a prior of ``prior_uses`` pseudo-counts; with zero steps they are used
    unchanged. The baseline adds ``smoothing`` to each count. At most ``broadcast_words`` words are
    broadcast.
    """

    steps: int = 2
    prior_uses: float = 10_000.0
    smoothing: float = 0.1
    broadcast_words: int = 1 << 17


def score_documents(
    docs: DataFrame,
    held_out: Column,
    vocabulary: PieceModel,
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train on all rows that are not ``held_out``, then score the full ``text`` of every row.

    Text is ASCII-lowercased and tokenised into words plus one end-of-text token. Returns
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    and two log10 probabilities: ``base_score`` (smoothed token counts) and ``score`` (lattice).

    Null or empty text has only the end-of-text token. Each row is counted and scored independently,
    even if its id is null or duplicated. Rows where ``held_out`` is null are used for training.
    With no training rows, the vocabulary's scores are used. Other columns are ignored, and empty
    input gives empty output.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        held_out.eqNullSafe(True).alias("held_out"),
        text_or_empty().alias("text"),
    )
    partial = map_batches(texts.drop("doc_id"), _count_words, "word string, count long")
    counts = materialize(
        partial.groupBy("word").agg(F.sum("count").alias("count")), "words"
    )
    n_docs = texts.where("NOT held_out").count()
    n_words, n_distinct = counts.agg(
        F.zeroifnull(F.sum("count")), F.count_if(F.col("count") > 0)
    ).first()
    denom = n_words + n_docs + config.smoothing * (n_distinct + (n_docs > 0) + 1)

    model = vocabulary
    for _ in range(config.steps):
        model = vocabulary.adapted(
            _compute_expected_counts(counts, model), n_docs, config.prior_uses
        )
    lexicon = _with_marginals(counts, model).withColumns(
        {
            "n_known": (F.col("count") > 0).cast("long"),
            "base_score": F.log10((F.col("count") + config.smoothing) / denom),
        }
    )
    return _sum_over_words(texts, lexicon, config.broadcast_words).select(
        "doc_id",
        "held_out",
        (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("n_known") + int(n_docs > 0)).alias("n_known"),
        F.lit(n_words + n_docs).cast("long").alias("train_tokens"),
        (F.col("base_score") + math.log10((n_docs + config.smoothing) / denom)).alias(
            "base_score"
        ),
        (F.col("score") + model.end_log_prob / math.log(10)).alias("score"),
    )


def _count_words(batch: pa.RecordBatch) -> dict:
    """Return every distinct word in the batch with its count in the training rows."""
    words = split_words(pc.ascii_lower(batch["text"]))
    is_train = np.repeat(~np.asarray(batch["held_out"]), words.texts.lengths)
    counts = np.bincount(words.texts.values[is_train], minlength=len(words.distinct))
    return {"word": words.distinct, "count": counts}


def _compute_expected_counts(counts: DataFrame, model: PieceModel) -> np.ndarray:
    model_bc = counts.sparkSession.sparkContext.broadcast(model)

    def run_e_step(batch: pa.RecordBatch) -> dict:
        expected = Lattices(batch["word"], model_bc.value).expected_uses(
            batch["count"].to_numpy()
        )
        return {"piece": np.flatnonzero(expected), "uses": expected[expected > 0]}

    train_counts = counts.where("count > 0")
    partial = map_batches(
        train_counts, run_e_step, "piece long, uses double", _LATTICE_BYTES
    )
    totals = partial.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), len(model.log_probs)
    )


def _with_marginals(counts: DataFrame, model: PieceModel) -> DataFrame:
    model_bc = counts.sparkSession.sparkContext.broadcast(model)

    def score_words(batch: pa.RecordBatch) -> dict:
        scores = Lattices(batch["word"], model_bc.value).log_marginals() / math.log(10)
        return {"word": batch["word"], "count": batch["count"], "score": scores}

    scored = map_batches(
        counts, score_words, "word string, count long, score double", _LATTICE_BYTES
    )
    return supersede(counts, scored, "lexicon")


def _collect_frequent_words(lexicon: DataFrame, max_words: int) -> pa.Table:
    """Collect up to ``max_words`` of the most frequent short words, using a histogram of counts."""
    short_words = lexicon.where(
        (F.col("count") > 1) & (F.length("word") <= _LONGEST_BROADCAST_WORD)
    )
    bucket = F.floor(8 * F.log2("count"))
    histogram = sorted(short_words.groupBy(bucket).count().collect(), reverse=True)
    running_totals = accumulate(n_words for _, n_words in histogram)
    top_buckets = [
        row[0] for row, total in zip(histogram, running_totals) if total <= max_words
    ]
    return (
        short_words.where(bucket.isin(top_buckets))
        .select("word", *_SUM_COLUMN_TYPES)
        .toArrow()
    )


def _sum_over_words(
    texts: DataFrame, lexicon: DataFrame, broadcast_words: int
) -> DataFrame:
    """Compute ``n_words`` for each text and sum the lexicon's metrics over its words."""
    frequent_bc = texts.sparkSession.sparkContext.broadcast(
        _collect_frequent_words(lexicon, broadcast_words)
    )

    def sum_frequent(batch: pa.RecordBatch) -> dict:
        words = split_words(pc.ascii_lower(batch["text"]))
        indices = pc.index_in(
            words.distinct, value_set=frequent_bc.value["word"].combine_chunks()
        )
        metrics = {
            x: frequent_bc.value[x].take(indices).fill_null(0).to_numpy()
            for x in _SUM_COLUMN_TYPES
        }
        rare = words.texts.where(np.asarray(indices.is_null())[words.texts.values])
        return {
            **{name: batch[name] for name in ("row", "doc_id", "held_out")},
            **{
                name: words.texts.look_up(metrics[name]).reduce()
                for name in _SUM_COLUMN_TYPES
            },
            "n_words": words.texts.lengths,
            "rare": pa.ListArray.from_arrays(
                rare.offsets, words.distinct.take(rare.values)
            ),
        }

    schema = "row long, doc_id long, held_out boolean, n_words long, rare array<string>"
    schema += "".join(f", {name} {dtype}" for name, dtype in _SUM_COLUMN_TYPES.items())
    with_row_ids = texts.withColumn("row", F.monotonically_increasing_id())
    frequent_sums = materialize(
        map_batches(with_row_ids, sum_frequent, schema), "scores"
    )
    rare_sums = (
        frequent_sums.select("row", F.explode("rare").alias("word"))
        .join(lexicon.hint("merge"), "word")
        .groupBy("row")
        .agg(*(F.sum(name).alias(f"rare_{name}") for name in _SUM_COLUMN_TYPES))
    )
    totals = {
        name: F.col(name) + F.zeroifnull(f"rare_{name}") for name in _SUM_COLUMN_TYPES
    }
    return frequent_sums.drop("rare").join(rare_sums, "row", "left").withColumns(totals)
