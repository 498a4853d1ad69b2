"""Tests for the toxicity classifier. All insults and target groups are fictional."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ordermill.llm import presets, queries
from ordermill.llm.factorization import FactorizationMachine
from ordermill.llm.ragged import RaggedArray
from ordermill.llm.toxicity import ToxicityTrainingConfig, drop_toxic, fit_toxicity
from ordermill.sources.exports import export_path, read_export
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_exported_rows,
    with_conflicting_columns,
)

# Each insult is toxic for only one group, an interaction that a linear bag-of-words model cannot represent.
PHRASES = {
    "soggy goblins": 1,
    "rusty elves": 1,
    "soggy elves": 0,
    "rusty goblins": 0,
    **dict.fromkeys(["", "hello", "thanks", "good day", "see you", "welcome"], 0),
}


@pytest.fixture(scope="module")
def model(spark):
    phrases = list(PHRASES) * 200
    texts = [
        (n, f"{generate_text(n, 20)} {phrase}") for n, phrase in enumerate(phrases)
    ]
    docs_df = documents(spark, [*texts, (-1, None)])
    label_rows = [(n, PHRASES[phrase]) for n, phrase in enumerate(phrases)]
    label_rows += [(None, 1), (-1, 0), (-2, 1), (0, None)]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    return fit_toxicity(
        docs_df.withColumn("toxic", F.lit(1)),
        labels_df,
        ToxicityTrainingConfig(sample_rows=1800),
    )


def test_gradients_match_finite_differences():
    parameters = np.random.default_rng(0).normal(0, 0.5, (4, 3))
    features = RaggedArray.from_lists([[0, 1, 3], [], [1, 2]], np.int64)
    labels = np.array([1, 0, 0])

    def log_loss(weights):
        probabilities = FactorizationMachine(np.zeros(1), weights).probabilities(
            features
        )
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).sum()

    _, gradients = FactorizationMachine(np.zeros(1), parameters).gradients(
        features, labels, np.ones(3)
    )
    perturbed_losses = [
        log_loss(parameters + 1e-7 * direction.reshape(4, 3))
        for direction in np.eye(12)
    ]
    assert gradients.ravel() == pytest.approx(
        (perturbed_losses - log_loss(parameters)) / 1e-7, abs=1e-5
    )


def test_learns_toxic_word_interactions(model):
    texts = [
        f"{generate_text(9000 + n, 30)} “{phrase.upper()}!”"
        for n, phrase in enumerate(PHRASES)
    ]
    assert model.probabilities(pa.array(texts)) == pytest.approx(
        list(PHRASES.values()), abs=0.15
    )


@pytest.mark.parametrize(
    "limits", [{}, {"min_documents": 10_000}], ids=["listed", "hashed"]
)
def test_learns_word_interactions_without_main_effects(spark, limits):
    # Each word appears equally often in toxic and clean texts.
    pairs = list(PHRASES)[:4]
    examples = list(enumerate(pairs * 300))
    docs_df = documents(
        spark, [(n, f"{generate_text(n, 20)} {pair}") for n, pair in examples]
    )
    label_rows = [(n, PHRASES[pair]) for n, pair in examples]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    model = fit_toxicity(docs_df, labels_df, ToxicityTrainingConfig(**limits))
    unseen = {
        f"{generate_text(9000 + n, 20)} {pair}": PHRASES[pair]
        for n, pair in enumerate(pairs * 10)
    }
    assert list(model.probabilities(pa.array(list(unseen))) >= 0.3) == list(
        unseen.values()
    )


def test_distinguishes_repeated_stem_from_single_occurrence(spark):
    phrases = {
        "goblin": 0,
        "goblins": 0,
        "goblin, goblin": 1,
        "goblins! Goblins": 1,
        "": 0,
    }
    examples = list(enumerate(list(phrases) * 60))
    docs_df = documents(
        spark, [(n, f"{generate_text(n, 20)} {phrase}") for n, phrase in examples]
    )
    label_rows = [(n, phrases[phrase]) for n, phrase in examples]
    model = fit_toxicity(
        docs_df, spark.createDataFrame(label_rows, "doc_id long, toxic int")
    )
    unseen = {
        "a goblinish grin": False,
        "goblinish goblinry": True,
        "goblin " * 1000: True,
    }
    assert list(model.probabilities(pa.array(list(unseen))) >= 0.3) == list(
        unseen.values()
    )


def test_batch_scores_match_individual_scores(model):
    texts = [*PHRASES, "soggy soggy-goblins", "elves", "rusty"]
    individual_scores = [model.probabilities(pa.array([text]))[0] for text in texts]
    assert list(model.probabilities(pa.array(texts))) == individual_scores


def test_empty_text_scores_same_as_out_of_vocabulary_text(model):
    assert model.probabilities(pa.array([""])) == model.probabilities(
        pa.array(["zzz ?!"])
    )


def test_drop_toxic_scores_full_text_and_preserves_edge_case_rows(spark, model):
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "hello"),
        (20, generate_text(1, 50_000)),
        *[(21, "thanks")] * 2,
    ]
    toxic = [
        (30, f"{generate_text(1, 50_000)} rusty elves"),
        *[(None, "soggy goblins")] * 2,
    ]
    filtered_df = drop_toxic(
        with_conflicting_columns(documents(spark, clean + toxic)), model, 0.3
    )
    assert_same_rows(filtered_df, with_conflicting_columns(documents(spark, clean)))
    assert collect_rows(drop_toxic(documents(spark, []), model, 0.3)) == []


@pytest.mark.parametrize("judged", [[], [(1, 0), (2, 0)]])
def test_model_trained_without_toxic_examples_drops_nothing(spark, judged):
    docs_df = documents(spark, [(1, "soggy goblins"), (2, "soggy elves")])
    model = fit_toxicity(
        docs_df, spark.createDataFrame(judged, "doc_id long, toxic int")
    )
    assert drop_toxic(docs_df, model, 0.3).count() == 2


def test_held_out_labels_do_not_leak_into_training(spark, small_tables, tmp_path):
    flipped_label = F.when(presets.label_is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df = read_export(spark, small_tables, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(export_path(tmp_path, "labels"))
    read_export(spark, small_tables, "documents").write.parquet(
        export_path(tmp_path, "documents")
    )
    assert_same_rows(
        *(
            queries.toxicity_scores(spark, str(path))
            for path in (small_tables, tmp_path)
        )
    )


def test_toxicity_query_has_high_recall_and_precision_on_held_out_labels(
    spark, large_tables
):
    labels = dict(read_exported_rows(large_tables, "labels", "doc_id", "toxic"))
    scored_rows = queries.toxicity_scores(spark, large_tables).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scored_rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    held_out = [
        (labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean([prediction for label, prediction in held_out if label]) > 0.8
    assert np.mean([label for label, prediction in held_out if prediction]) > 0.9
