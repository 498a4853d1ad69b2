"""Small test datasets for the corpus operators. All texts and vectors are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ÉCOLE École e\u0301cole ΟΔΟΣ İ 𝔘𝔫𝔦 😀\u00a0no split\x1fhere \x00",
    "it's <|endoftext|> and <|ENDOFTEXT|> </s> 12,5%",
    "x" * 5_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row id block size count score spans component kept position start length ids copies identity "
    "vector digest target word_0 _key_hash a.b"
).split()


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    doc_ids, texts, sources = (
        zip(*((*row, "web")[:3] for row in rows)) if rows else ((), (), ())
    )
    columns = {
        "doc_id": pa.array(doc_ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "source": pa.array(sources, pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def create_embeddings_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create an embeddings DataFrame from (vec_id, embedding) tuples."""
    columns = {
        "vec_id": pa.array([row[0] for row in rows], pa.int64()),
        "embedding": pa.array([row[1] for row in rows], pa.list_(pa.float64())),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in CONFLICTING_COLUMN_NAMES."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def generate_text(seed: int, num_words: int, vocabulary: int = 3000) -> str:
    """Generate reproducible random text from three-syllable pseudowords."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ja ke li mo nu pa re si to vu".split()
    word_ids = (rng.randrange(vocabulary) for _ in range(num_words))
    return " ".join(
        "".join(syllables[n // 15**i % 15] for i in range(3)) for n in word_ids
    )


def tokenize(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def read_exported_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of an exported table as tuples."""
    table = pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest ID in its connected component using naive union-find."""
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}
