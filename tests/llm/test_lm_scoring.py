import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ordermill.llm import presets, queries
from ordermill.llm.encoding import tokenizer_file
from ordermill.llm.lattice import Lattices, PieceModel
from ordermill.llm.lm_scoring import TrainingConfig, score_documents
from tests.comparison import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_exported_rows,
    with_conflicting_columns,
    tokenize,
)

WEIGHTS = {
    b" ": 9,
    b"a": 8,
    b"b": 7,
    b"ab": 6,
    b" ba": 5,
    b"aba": 4,
    "é".encode(): 3,
    b"de": 1,
}
ALL_WEIGHTS = {bytes([byte]): 1 for byte in range(256)} | WEIGHTS
TOTAL = sum(ALL_WEIGHTS.values()) + 2
MODEL = PieceModel.from_weights(WEIGHTS, end_weight=2)


def segmentations(text):
    if not text:
        yield []
    for end in range(1, len(text) + 1):
        if text[:end] in ALL_WEIGHTS:
            yield from ([text[:end], *rest] for rest in segmentations(text[end:]))


def chance(pieces):
    return math.prod(ALL_WEIGHTS[piece] / TOTAL for piece in pieces)


def text_log10_prob(text, model):
    words = tokenize(text)
    log_marginals = Lattices(pa.array(words), model).log_marginals() if words else []
    return (sum(log_marginals) + model.end_log_prob) / math.log(10)


def baseline_scores(rows):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(b"%d" % doc_id) % 10 == 0

    tokenized_docs = [(doc_id, [*tokenize(text), None]) for doc_id, text in rows]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    for doc_id, tokens in tokenized_docs:
        smoothed_total = total + 0.1 * (len(counts) + 1)
        score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        in_vocab_count = sum(token in counts for token in tokens)
        yield doc_id, is_held_out(doc_id), len(
            tokens
        ), in_vocab_count, total, pytest.approx(score, rel=1e-9)


def sort_rows(rows):
    return sorted(rows, key=lambda row: (str(row[0]), row[2]))


def test_forward_backward_matches_sum_over_all_segmentations():
    words = ["baba", "a", "éabab😀", "d", "dede"]
    counts = np.array([3, 1, 2, 5, 1])
    lattices = Lattices(pa.array(words), MODEL)
    reference_counts = Counter()
    for word, count, log_marginal in zip(words, counts, lattices.log_marginals()):
        paths = list(segmentations(f" {word}".encode()))
        assert log_marginal == pytest.approx(math.log(sum(map(chance, paths))))
        for path in paths:
            for piece in path:
                reference_counts[piece] += count * chance(path) / math.exp(log_marginal)
    piece_counts = lattices.expected_uses(counts)
    assert sorted(piece_counts[piece_counts > 0]) == pytest.approx(
        sorted(reference_counts.values())
    )


def test_model_probabilities_sum_to_one():
    base_model = PieceModel.from_sentencepiece(tokenizer_file("piece_bpe_32k.model"))
    piece_counts = Lattices(pa.array(["hello", "wörld"]), base_model).expected_uses(
        np.array([40, 2])
    )
    for model in (base_model, base_model.adapted(piece_counts, texts=3, prior_uses=10)):
        assert np.exp(model.log_probs).sum() + math.exp(
            model.end_log_prob
        ) == pytest.approx(1)


def test_broadcast_and_joined_word_scores_match_reference_with_edge_cases(spark):
    rows = [(n, generate_text(n, 40, vocabulary=300)) for n in range(10, 60)]
    rows += [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (70, generate_text(0, 30_000)),
        *[(11, "Again")] * 30,
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    config = TrainingConfig(steps=0, broadcast_words=200)
    scored_rows = sort_rows(
        collect_rows(score_documents(docs_df, presets.in_fold(0, 10), MODEL, config))
    )
    expected_scores = (pytest.approx(text_log10_prob(text, MODEL)) for _, text in rows)
    assert scored_rows == sort_rows(
        (*row, score) for row, score in zip(baseline_scores(rows), expected_scores)
    )


def test_falls_back_to_base_model_without_training_data(spark):
    assert (
        collect_rows(score_documents(documents(spark, []), F.lit(False), MODEL)) == []
    )
    [row] = collect_rows(
        score_documents(documents(spark, [(1, "ab ba")]), F.lit(True), MODEL)
    )
    assert row == (
        1,
        True,
        3,
        0,
        0,
        0.0,
        pytest.approx(text_log10_prob("ab ba", MODEL)),
    )


def test_likelihoods_query_matches_baseline_and_training_improves_held_out_scores(
    spark, small_tables
):
    rows = read_exported_rows(small_tables, "documents", "doc_id", "text")
    scored_rows = collect_rows(queries.document_likelihoods(spark, small_tables))
    assert sort_rows(row[:-1] for row in scored_rows) == sort_rows(
        baseline_scores(rows)
    )
    base_model = PieceModel.from_sentencepiece(tokenizer_file("piece_bpe_32k.model"))
    held_out_scores = {row[0]: row[-1] for row in scored_rows if row[1]}
    untrained_score = sum(
        text_log10_prob(text, base_model)
        for doc_id, text in rows
        if doc_id in held_out_scores
    )
    assert 0.8 * untrained_score < sum(held_out_scores.values()) < 0
