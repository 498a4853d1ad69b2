"""Read and write token ids as ORC.

ORC stores the token ids of all documents in a stripe as one run-length encoded integer stream.
Stripes are read independently. Row-group statistics and Bloom filters on ``doc_id`` let readers
skip row groups that do not contain the requested documents.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.columns import select_ids_and_texts
from ordermill.llm.encoding import TextEncoder
from ordermill.llm.ragged import RaggedArray
from ordermill.llm.tasks import map_batches
from ordermill.operators.windows import apply_global_windows, running_sum
from ordermill.sources.filesystem import join_path

_TOKENS_SCHEMA = "position long, doc_id long, n_tokens long, ids array<int>"
_OFFSETS_SCHEMA = "position long, doc_id long, n_tokens long, start long"


@dataclass(frozen=True)
class OrcLayout:
    """ORC settings: stripe size, row index stride and Bloom filter false positive rate."""

    stripe_bytes: int = 32 << 20
    index_stride: int = 1000
    bloom_error: float = 0.01

    def options(self) -> dict[str, str]:
        """Return the layout as options for Spark's ORC writer."""
        return {
            "compression": "zstd",
            "orc.write.format": "0.12",
            "orc.encoding.strategy": "COMPRESSION",
            "orc.stripe.size": str(self.stripe_bytes),
            "orc.rows.between.memory.checks": str(min(self.index_stride, 1000)),
            "orc.create.index": "true",
            "orc.row.index.stride": str(self.index_stride),
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": str(self.bloom_error),
        }


@dataclass(frozen=True)
class TokenStore:
    """A folder containing the ``tokens`` and ``offsets`` tables.

    Both have one row per document. ``position`` is a unique row id that increases in storage order.
    """

    spark: SparkSession
    path: str

    def tokens(self, doc_ids: Collection[int] | None = None) -> DataFrame:
        """Read ``position``, ``doc_id``, ``n_tokens`` and ``ids`` for all or selected documents."""
        df = self.spark.read.schema(_TOKENS_SCHEMA).orc(join_path(self.path, "tokens"))
        return df if doc_ids is None else df.where(F.col("doc_id").isin(list(doc_ids)))

    def offsets(self) -> DataFrame:
        """Read ``position``, ``doc_id``, ``n_tokens`` and ``start``, the global token offset."""
        return self.spark.read.schema(_OFFSETS_SCHEMA).orc(
            join_path(self.path, "offsets")
        )


def write_token_store(
    docs: DataFrame, path: str, encoder: TextEncoder, layout: OrcLayout = OrcLayout()
) -> TokenStore:
    """Tokenize every ``text`` and write the token ids to a new folder, sorted by ``doc_id``.

    File names sort in the same order. Texts are shuffled once; token ids are never shuffled. A null
    or empty text is stored as just the end token, and long texts are not truncated. Every row is
    written: null document ids sort first, and duplicates are ordered deterministically by text
    hash. Other columns are ignored, and empty input produces an empty store.
    """
    spark = docs.sparkSession
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def encode(batch: pa.RecordBatch) -> dict:
        ids = broadcast_encoder.value.encode(batch["text"])
        return {
            "position": batch["position"],
            "doc_id": batch["doc_id"],
            "n_tokens": ids.lengths,
            "ids": RaggedArray(ids.values.astype(np.int32), ids.offsets).to_arrow(),
        }

    # Use the input partition id as the last range key to avoid skew from many identical rows.
    sorted_df = (
        select_ids_and_texts(docs)
        .withColumns({"tie": F.xxhash64("text"), "origin": F.spark_partition_id()})
        .repartitionByRange("doc_id", "tie", "origin")
        .sortWithinPartitions("doc_id", "tie")
        .select(F.monotonically_increasing_id().alias("position"), "doc_id", "text")
    )
    tokens_df = map_batches(sorted_df, encode, _TOKENS_SCHEMA)
    tokens_df.write.options(**layout.options()).orc(join_path(path, "tokens"))

    store = TokenStore(spark, path)
    lengths_df = store.tokens().drop("ids")
    ends_df = apply_global_windows(
        lengths_df, ["position"], end=running_sum(F.col("n_tokens"))
    )
    offsets_df = ends_df.select(
        *lengths_df.columns, (F.col("end") - F.col("n_tokens")).alias("start")
    )
    offsets_df.write.options(**layout.options()).orc(join_path(path, "offsets"))
    return store
