"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the directory of exported tables.
All but the last preserve the input schema. Edge-case rows are handled as documented by each
stage's operator and never fail the run.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from ordermill.llm import presets
from ordermill.llm.mixing import mix_sources
from ordermill.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from ordermill.llm.packing import pack_documents
from ordermill.llm.queries import with_checksums
from ordermill.llm.secret_scan import mask_secrets
from ordermill.llm.toxicity import drop_toxic
from ordermill.session import build_session
from ordermill.sources.exports import read_export
from ordermill.sources.workspace import materialize, supersede


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, using a classifier trained on the labelled documents in ``sf_dir``.

    Only the text is scored, so duplicate rows get the same result. Null text is treated as empty.
    """
    return drop_toxic(
        docs, presets.toxicity_model(spark, sf_dir), presets.TOXICITY_THRESHOLD
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (five-word shingle similarity >= 80%), keeping each group's lowest id.

    Duplicate rows are kept once. Documents with no words or no id never match and are retained.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials without dropping rows. Null or credential-free text is unchanged."""
    return mask_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share of the word count."""
    return mix_sources(docs, presets.mix_config())


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicates and null text, and return the packed segments."""
    return with_checksums(pack_documents(docs, presets.encoder(), presets.WINDOW))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_copies),
    ("secrets", remove_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result."""
    (name, first_stage), *remaining_stages = STAGES
    docs = materialize(
        first_stage(spark, read_export(spark, sf_dir, "documents"), sf_dir), name
    )
    for name, stage in remaining_stages:
        docs = supersede(docs, stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline on the directory given on the command line and write the result."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "folder", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
