"""Classify toxicity with a factorization machine over hashed terms.

Pairwise interactions let the model learn that an insult and the mention of a group are toxic
together but harmless apart. A word or stem yields one term when it occurs and a second when it
repeats, which distinguishes sustained abuse from a single mention. Neither is normalized by text
length, so a few words can flag a very long document. The most predictive and the most frequent
terms have their own weight and factors; the rest share those of a hash bucket. A word with no
effect alone can therefore still be part of a toxic pair, and no rare word inherits the weight of a
predictive insult through a hash collision.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.columns import select_ids_and_texts, text_or_empty
from ordermill.llm.factorization import (
    FactorizationMachine,
    OptimizerConfig,
    fit_factorization_machine,
)
from ordermill.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from ordermill.llm.samples import sample_by_hash
from ordermill.llm.tasks import make_arrow_udf, map_batches
from ordermill.llm.words import hash_words, index_words, split_words
from ordermill.sources.workspace import materialize, supersede

_STEM_LENGTHS = (3, 4, 5, 6)


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Settings for training on at most ``sample_rows`` labelled documents, sampled by hash.

    Up to ``max_terms`` terms are selected as predictive: their G statistic against the label is at
    least ``min_evidence`` (p = 0.001 by default). These and the ``common_terms`` most frequent
    remaining terms get dedicated features if they occur in at least ``min_documents`` examples. All
    other terms, including unseen ones, are hashed into ``buckets`` additional features. An example
    is stored as one bit per feature, regardless of text length.
    """

    sample_rows: int = 200_000
    max_terms: int = 2048
    min_documents: int = 2
    min_evidence: float = 10.83
    common_terms: int = 1024
    buckets: int = 4096
    fitting: OptimizerConfig = OptimizerConfig()


@dataclass(frozen=True)
class Vocabulary:
    """Hashes of the terms with dedicated features. Hash buckets are indexed after them."""

    terms: pa.Array
    buckets: int

    def __len__(self) -> int:
        return len(self.terms) + self.buckets

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Return the feature index of each term hash."""
        ids = pc.index_in(hashes, value_set=self.terms).fill_null(-1).to_numpy()
        return np.where(ids >= 0, ids, len(self.terms) + hashes % self.buckets).astype(
            np.int32
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary and a factorization machine trained on its features."""

    vocabulary: Vocabulary
    machine: FactorizationMachine

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic. Texts must not be null."""
        is_active = self.machine.parameters.any(axis=1)
        return self.machine.probabilities(
            _extract_features(texts, self.vocabulary, is_active)
        )

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the toxicity probability as a column, based only on the full, non-null text."""
        broadcast_model = spark.sparkContext.broadcast(self)

        def predict(texts: pa.Array) -> pa.Array:
            return pa.array(broadcast_model.value.probabilities(texts))

        return make_arrow_udf(spark, predict, "double")(text)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Null ids and labels are dropped, and an id with several labels takes the maximum. A null text
    is treated as empty. Ids with the same text and label are deduplicated to the smallest, which
    contributes one example per row. With no examples, or no toxic ones, the model flags nothing as
    toxic. Other columns are ignored.
    """
    examples_df = _sample_training_examples(
        select_ids_and_texts(docs), labels, config.sample_rows
    )
    predictive_terms, common_terms = _select_terms(examples_df, config)
    vocabulary = Vocabulary(
        pa.concat_arrays([predictive_terms, common_terms]), config.buckets
    )
    num_features = len(vocabulary)

    def featurize(batch: pa.RecordBatch) -> dict:
        bits = _extract_features(
            batch["text"], vocabulary, np.ones(num_features, bool)
        ).to_bits(num_features)
        return {"toxic": batch["toxic"], "features": [row.tobytes() for row in bits]}

    features_df = map_batches(examples_df, featurize, "toxic int, features binary")
    counts_df = materialize(
        features_df.groupBy("toxic", "features").count(), "examples"
    )
    table = sample_by_hash(counts_df, counts_df.count(), config.sample_rows).toArrow()
    bits = np.zeros((len(table), -(-num_features // 8)), np.uint8)
    for row, features in zip(bits, table["features"]):
        row[:] = np.frombuffer(features.as_py(), np.uint8)
    toxic = table["toxic"].to_numpy()
    counts = table["count"].to_numpy()
    is_weak_feature = np.arange(num_features) >= len(predictive_terms)
    return ToxicityModel(
        vocabulary,
        fit_factorization_machine(bits, toxic, counts, is_weak_feature, config.fitting),
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, min_score: float) -> DataFrame:
    """Keep the rows whose ``text`` scores below ``min_score``, without a shuffle.

    A null or empty text is scored as having no known terms. Duplicate rows are kept or dropped
    together, all columns pass through regardless of name, and empty input returns an empty result.
    """
    return docs.where(model.score(docs.sparkSession, text_or_empty()) < min_score)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample texts with their labels. Only the sample is broadcast, and no text is shuffled."""
    labelled_df = (
        labels.groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .dropna()
    )
    labelled_df = materialize(
        labelled_df.join(docs.select("doc_id"), "doc_id", "left_semi"), "labels"
    )
    sampled_df = docs.join(
        F.broadcast(sample_by_hash(labelled_df, labelled_df.count(), max_rows)),
        "doc_id",
    )
    deduped_df = sampled_df.groupBy("toxic", F.xxhash64("text")).agg(
        F.min("doc_id").alias("doc_id")
    )
    deduped_df = supersede(labelled_df, deduped_df.select("doc_id", "toxic"), "labels")
    return docs.join(F.broadcast(deduped_df), "doc_id")


def _extract_word_forms(words: pa.Array) -> tuple[np.ndarray, RaggedArray]:
    """Return the word form hashes, and each word's forms as indices into that array.

    Forms are the lowercased alphanumeric tokens and their prefix stems, which let the model
    recognize unseen inflections of a word.
    """
    tokens = index_words(pc.split_pattern_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+"))
    padded = pc.binary_join_element_wise(tokens.distinct, "", " ")
    variants = [
        padded,
        *(pc.utf8_slice_codeunits(padded, 0, length) for length in _STEM_LENGTHS),
    ]
    forms = pa.concat_arrays(variants).dictionary_encode()
    form_ids = forms.indices.to_numpy().reshape(len(variants), len(padded)).T.ravel()
    token_forms, _ = RaggedArray.from_lengths(
        form_ids, np.full(len(padded), len(variants))
    ).tally()
    return hash_words(forms.dictionary).view(np.int64), tokens.texts.expand(token_forms)


def _terms(
    texts: pa.Array, term_filter: Callable[[np.ndarray], np.ndarray] | None = None
) -> tuple[np.ndarray, RaggedArray]:
    """Return the batch's term hashes, and each text's distinct terms as indices into that array.

    Term ``2 * n`` is the first occurrence of form ``n``, and term ``2 * n + 1`` is its second. If
    ``term_filter`` is given, a form is skipped when the filter rejects both of its term hashes.
    """
    words = split_words(texts)
    form_hashes, word_forms = _extract_word_forms(words.distinct)
    hashes = np.column_stack([form_hashes, ~form_hashes]).ravel()
    if term_filter is not None:
        word_forms = word_forms.where(
            term_filter(hashes).reshape(-1, 2).any(axis=1)[word_forms.values]
        )
    text_forms, counts = words.texts.expand(word_forms).tally()
    num_terms = np.minimum(counts, 2)
    return hashes, RaggedArray(
        concat_ranges(2 * text_forms.values, num_terms),
        lengths_to_offsets(num_terms)[text_forms.offsets],
    )


def _extract_features(
    texts: pa.Array, vocabulary: Vocabulary, is_active: np.ndarray
) -> RaggedArray:
    """Return each text's distinct feature indices, filtered by the ``is_active`` mask."""
    hashes, text_terms = _terms(
        texts, lambda hashes: is_active[vocabulary.numbers(hashes)]
    )
    feature_indices = text_terms.look_up(vocabulary.numbers(hashes))
    return feature_indices.where(is_active[feature_indices.values]).tally()[0]


def _count_terms(batch: pa.RecordBatch) -> dict:
    hashes, terms = _terms(batch["text"])
    toxic_terms = terms.values[batch["toxic"].to_numpy()[terms.owners()] == 1]
    doc_freq, toxic_freq = (
        np.bincount(x, minlength=len(hashes)) for x in (terms.values, toxic_terms)
    )
    seen = doc_freq > 0
    return {
        "term": hashes[seen],
        "documents": doc_freq[seen],
        "toxic": toxic_freq[seen],
    }


def _select_terms(
    examples_df: DataFrame, config: ToxicityTrainingConfig
) -> tuple[pa.Array, pa.Array]:
    """Select the most predictive terms by G-test, and the most frequent of the remaining terms."""
    total_docs, total_toxic = examples_df.agg(
        F.count("*"), F.count_if(F.col("toxic") == 1)
    ).first()
    partial_df = map_batches(
        examples_df, _count_terms, "term long, documents long, toxic long"
    )
    counts_df = partial_df.groupBy("term").agg(
        *(F.sum(x).alias(x) for x in ("documents", "toxic"))
    )

    def log_likelihood(num_toxic: Column, num_docs: Column) -> Column:
        class_counts = num_toxic, num_docs - num_toxic
        return sum(
            F.when(n > 0, n * F.log(n / num_docs)).otherwise(0.0) for n in class_counts
        )

    present = F.col("toxic"), F.col("documents")
    absent = total_toxic - F.col("toxic"), total_docs - F.col("documents")
    overall = F.lit(total_toxic), F.lit(total_docs)
    g_stat = 2 * (
        log_likelihood(*present) + log_likelihood(*absent) - log_likelihood(*overall)
    )
    scored_df = counts_df.where(F.col("documents") >= config.min_documents).withColumn(
        "g", g_stat
    )
    top_scored_df = scored_df.orderBy(F.desc("g"), "term").limit(config.max_terms)
    max_vocab_terms = config.max_terms + config.common_terms
    frequent_df = scored_df.orderBy(F.desc("documents"), "term").limit(max_vocab_terms)
    ranked = sorted(
        set(top_scored_df.union(frequent_df).collect()), key=lambda x: (-x.g, x.term)
    )
    predictive = [x for x in ranked[: config.max_terms] if x.g >= config.min_evidence]
    remaining = sorted(ranked[len(predictive) :], key=lambda x: (-x.documents, x.term))
    return (
        pa.array([x.term for x in predictive], pa.int64()),
        pa.array([x.term for x in remaining[: config.common_terms]], pa.int64()),
    )
