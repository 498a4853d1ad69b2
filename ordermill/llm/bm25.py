"""BM25 over token ids, using corpus-wide statistics and a per-shard inverted index."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.ragged import RaggedArray
from ordermill.llm.tasks import map_batches

# Standard BM25 parameters: term frequency saturation (K1) and length normalization (B).
K1 = 1.2
B = 0.75


@dataclass(frozen=True)
class TermStatistics:
    """The inverse document frequency of every token id, and the mean passage length."""

    idf: np.ndarray
    mean_length: float


def compute_term_statistics(
    passages: DataFrame, id_type: np.dtype, id_limit: int
) -> TermStatistics:
    """Compute corpus statistics from passages with a binary ``ids`` column and a ``length`` column.

    Collects at most one row per vocabulary id to the driver.
    """

    def count_doc_freqs(batch: pa.RecordBatch) -> dict:
        terms, _ = RaggedArray.from_binary(batch["ids"], id_type).tally()
        doc_freqs = np.bincount(terms.values)
        return {"term": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}

    partial_counts = map_batches(
        passages.select("ids"), count_doc_freqs, "term long, holders long", 2 << 20
    )
    total_counts = (
        partial_counts.groupBy("term").agg(F.sum("holders").alias("holders")).toArrow()
    )
    doc_freqs = np.zeros(id_limit)
    doc_freqs[total_counts["term"].to_numpy()] = total_counts["holders"].to_numpy()
    num_passages, mean_length = passages.agg(F.count("*"), F.avg("length")).first()
    return TermStatistics(
        np.log1p((num_passages - doc_freqs + 0.5) / (doc_freqs + 0.5)),
        mean_length or 1.0,
    )


class InvertedIndex:
    """Maps each term to its posting list of passages and their BM25 weights."""

    def __init__(self, passages: RaggedArray, statistics: TermStatistics) -> None:
        terms, term_freqs = passages.tally()
        passage_indices = terms.owners()
        length_norm = K1 * (1 - B + B * passages.lengths / statistics.mean_length)
        weights = (
            statistics.idf[terms.values]
            * term_freqs
            * (K1 + 1)
            / (term_freqs + length_norm[passage_indices])
        )
        term_order = np.argsort(terms.values, kind="stable")
        doc_freqs = np.bincount(terms.values, minlength=len(statistics.idf))
        self._terms = terms
        self._postings = RaggedArray.from_lengths(
            passage_indices[term_order], doc_freqs
        )
        self._weights = weights[term_order]

    def scores(self, passage_index: int) -> np.ndarray:
        """Score every passage, using the distinct terms of the given passage as the query."""
        posting_indices = self._postings.places(self._terms[passage_index]).values
        return np.bincount(
            self._postings.values[posting_indices],
            self._weights[posting_indices],
            len(self._terms),
        )
