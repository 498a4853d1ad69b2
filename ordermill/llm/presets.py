"""Settings shared by the predefined corpus queries and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.encoding import TextEncoder, tokenizer_file
from ordermill.llm.mixing import MixConfig, cyclic_weights
from ordermill.llm.toxicity import ToxicityModel, fit_toxicity
from ordermill.sources.exports import read_export

WINDOW = 4096
TOXICITY_THRESHOLD = 0.3


def encoder() -> TextEncoder:
    """Return the word-level BPE tokenizer, with id 2 as the end-of-document token."""
    return TextEncoder(tokenizer_file("word_bpe_49k.json"), end_id=2)


def mix_config() -> MixConfig:
    """Return a mix of 1.5x the corpus, with cyclic weights 5, 2, 1 and up to 2 copies per text."""
    return MixConfig(cyclic_weights(5, 2, 1), volume=1.5, max_repeats=2)


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``.

    The result is false for a null id.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def label_is_held_out() -> Column:
    """Flag the 25% of documents whose labels are held out to test the toxicity model."""
    return in_fold(2, 4)


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train the toxicity model on a folder's documents, excluding the held-out labels."""
    labels = read_export(spark, folder, "labels").where(~label_is_held_out())
    return fit_toxicity(read_export(spark, folder, "documents"), labels)
