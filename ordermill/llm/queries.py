"""Predefined queries that run the corpus operators on a folder of exported tables.

The folder holds ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic), ``embeddings``
(vec_id, embedding) or ``pages`` (page_id, url, html), each as ``<name>.parquet``.
"""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm import presets
from ordermill.llm.columns import text_or_empty
from ordermill.llm.encoding import tokenizer_file
from ordermill.llm.html_text import extract_main_text
from ordermill.llm.lattice import PieceModel
from ordermill.llm.lm_scoring import score_documents
from ordermill.llm.mixing import plan_mix
from ordermill.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from ordermill.llm.neighbours import nearest_neighbours
from ordermill.llm.packing import pack_documents
from ordermill.llm.ragged import RaggedArray
from ordermill.llm.range_join import find_embedding_duplicates
from ordermill.llm.secret_scan import BASE_RULES, scan_secrets
from ordermill.llm.tasks import map_batches
from ordermill.llm.token_store import write_token_store
from ordermill.sources.exports import read_export
from ordermill.sources.workspace import create_scratch_folder


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's match count at cosine similarity >= 0.95, component and keep flag."""
    return find_embedding_duplicates(
        read_export(spark, folder, "embeddings"), min_cosine=0.95
    )


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate component and keep flag, using two-word shingles."""
    return find_near_duplicates(
        read_export(spark, folder, "documents"), SimilarityConfig(shingle_words=2)
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is a multiple of 20."""
    embeddings = read_export(spark, folder, "embeddings")
    return nearest_neighbours(embeddings.where("vec_id % 20 = 0"), embeddings, k=20)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained without held-out labels."""
    score = presets.toxicity_model(spark, folder).score(spark, text_or_empty())
    docs = read_export(spark, folder, "documents")
    held_out = presets.label_is_held_out().alias("held_out")
    scored = docs.select("doc_id", held_out, score.alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= presets.TOXICITY_THRESHOLD).cast("int")
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's subword and word log probabilities, training on 90% of the corpus."""
    vocabulary = PieceModel.from_sentencepiece(tokenizer_file("piece_bpe_32k.model"))
    docs = read_export(spark, folder, "documents")
    return score_documents(docs, presets.in_fold(0, 10), vocabulary)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with base-kind counts and a digest."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(entries, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(
        read_export(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "row.doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token store, then read back their offsets and checksums."""

    def compute_checksums(batch: pa.RecordBatch) -> dict:
        crcs = [
            zlib.crc32(ids.astype("<u4"))
            for ids in RaggedArray.from_arrow(batch["ids"])
        ]
        return {"position": batch["position"], "ids_crc32": crcs}

    docs = read_export(spark, folder, "documents")
    store = write_token_store(
        docs, create_scratch_folder(spark, "tokens"), presets.encoder()
    )
    tokens = store.tokens().select("position", "ids")
    checksums = map_batches(tokens, compute_checksums, "position long, ids_crc32 long")
    with_offsets = checksums.join(store.offsets(), "position")
    return with_offsets.select("doc_id", "start", "n_tokens", "ids_crc32")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word count, its source's target, and the words it adds to the mix."""
    docs = read_export(spark, folder, "documents")
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    plan = plan_mix(docs, presets.mix_config())
    return plan.select(
        "row.doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with its checksum."""
    docs = read_export(spark, folder, "documents")
    return with_checksums(pack_documents(docs, presets.encoder(), presets.WINDOW)).drop(
        "ids"
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add the CRC-32 of each packed piece's token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    position_cols = "sequence_id", "offset", "doc_row"
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *position_cols, "ids"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, with its length in code points."""
    extracted = extract_main_text(read_export(spark, folder, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)
