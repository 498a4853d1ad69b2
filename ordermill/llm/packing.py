"""Pack related documents into the same training sequence using lexical retrieval.

Passages are partitioned into shards of bounded size, co-locating those whose tokens have the same
MinHash. Each shard builds a BM25 index. A sequence starts with a seed passage and is filled with
its top-ranked unused neighbours; the remainder of the passage that overflows seeds the next one.
See Zhao et al., "Analysing the impact of sequence composition on language model pre-training"
(ACL 2024).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.bm25 import InvertedIndex, TermStatistics, compute_term_statistics
from ordermill.llm.columns import select_ids_and_texts
from ordermill.llm.encoding import TextEncoder
from ordermill.llm.ragged import RaggedArray, concat_ranges
from ordermill.llm.shards import Shards
from ordermill.llm.tasks import map_batches, map_groups
from ordermill.sources.workspace import materialize

_PASSAGE_SCHEMA = "doc_row long, doc_id long, doc_tokens long, start long, length long, topic long, ids binary"
_PIECE_SCHEMA = (
    "doc_id long, doc_row long, doc_tokens long, start long, length long, "
    "sequence_id long, offset long, ids binary"
)
_SEQUENCE_BITS = 24


class _Piece(NamedTuple):
    passage: int
    start: int
    length: int
    offset: int


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    window: int = 4096,
    windows_per_shard: int = 256,
) -> DataFrame:
    """Pack every ``text`` into sequences of at most ``window`` tokens, returning one row per piece.

    A piece is a slice of ``length`` tokens, beginning at ``start``, of a document with
    ``doc_tokens`` tokens. ``ids`` holds its token ids as little-endian unsigned 32-bit integers. It
    is placed at ``offset`` in sequence ``sequence_id``. Sequence ids are not contiguous. Only the
    last sequence of a shard, about one in ``windows_per_shard``, can need padding.

    A null or empty text encodes to just the end token, and a long one is split into windows. Each
    input row is packed once, even if its ``doc_id`` is null or duplicated; ``doc_row``
    distinguishes such rows, and they share a sequence only if no other passages remain. Score ties
    go to the smaller id. Other columns are ignored, and empty input produces no pieces.
    """
    sc = docs.sparkSession.sparkContext
    id_type = encoder.id_type
    broadcast_encoder = sc.broadcast(encoder)
    numbered = select_ids_and_texts(docs).withColumn(
        "doc_row", F.monotonically_increasing_id()
    )
    encoded = map_batches(
        numbered,
        lambda batch: _split_into_passages(batch, broadcast_encoder.value, window),
        _PASSAGE_SCHEMA,
    )
    passages = materialize(encoded, "passages", compression="zstd")

    statistics = sc.broadcast(
        compute_term_statistics(passages, id_type, encoder.id_limit)
    )
    capacity = windows_per_shard * window
    shards = Shards.measure(
        passages, "topic", encoder.id_limit, F.col("length"), capacity
    )
    sharded = shards.assign(passages, "topic", F.xxhash64("doc_row", "start"))
    return map_groups(
        sharded,
        "shard",
        lambda shard: _pack_shard(shard, statistics.value, id_type, window),
        _PIECE_SCHEMA,
    )


def _split_into_passages(
    batch: pa.RecordBatch, encoder: TextEncoder, window: int
) -> dict:
    """Tokenize documents and split them into passages of at most ``window`` tokens."""
    ids = encoder.encode(batch["text"])
    counts = -(-ids.lengths // window)
    doc_indices = np.repeat(np.arange(len(ids)), counts)
    starts = concat_ranges(np.zeros_like(counts), counts) * window
    passages = RaggedArray.from_lengths(
        ids.values, np.minimum(ids.lengths[doc_indices] - starts, window)
    )
    min_hash = (
        np.random.default_rng(0).permutation(encoder.id_limit).astype(encoder.id_type)
    )
    min_hash[encoder.end_id] = encoder.id_limit - 1
    return {
        "doc_row": batch["doc_row"].take(doc_indices),
        "doc_id": batch["doc_id"].take(doc_indices),
        "doc_tokens": ids.lengths[doc_indices],
        "start": starts,
        "length": passages.lengths,
        "topic": passages.look_up(min_hash).reduce(np.minimum),
        "ids": passages.to_binary(),
    }


def _pack_shard(
    shard: pa.RecordBatch, statistics: TermStatistics, id_type: np.dtype, window: int
) -> dict:
    shard = shard.append_column("is_full", pc.equal(shard["length"], window))
    sort_keys = "is_full", "doc_id", "doc_row", "start"
    shard = shard.sort_by([(name, "ascending") for name in sort_keys])
    passages = RaggedArray.from_binary(shard["ids"], id_type)
    short_passages = shard[: shard["is_full"].false_count]
    doc_keys = (
        short_passages["doc_id"]
        .dictionary_encode(null_encoding="encode")
        .indices.to_pylist()
    )
    sequences = chain(
        ([_Piece(row, 0, window, 0)] for row in range(len(short_passages), len(shard))),
        _fill_windows(
            RaggedArray.from_binary(short_passages["ids"], id_type),
            doc_keys,
            statistics,
            window,
        ),
    )
    placements = [(i, *piece) for i, pieces in enumerate(sequences) for piece in pieces]
    sequence_indices, passage_indices, starts, lengths, offsets = np.array(placements).T
    ids = passages.values[
        concat_ranges(passages.offsets[passage_indices] + starts, lengths)
    ]
    return {
        **{
            name: shard[name].take(passage_indices)
            for name in ("doc_id", "doc_row", "doc_tokens")
        },
        "start": shard["start"].to_numpy()[passage_indices] + starts,
        "length": lengths,
        "sequence_id": (shard["shard"][0].as_py() << _SEQUENCE_BITS) + sequence_indices,
        "offset": offsets,
        "ids": RaggedArray.from_lengths(ids.astype("<u4"), lengths).to_binary(),
    }


def _fill_windows(
    passages: RaggedArray, doc_keys: list[int], statistics: TermStatistics, window: int
) -> Iterator[list[_Piece]]:
    """Yield packed sequences, each a seed passage followed by its top-ranked unused neighbours."""
    index = InvertedIndex(passages, statistics)
    lengths = passages.lengths
    remaining, seed = lengths.copy(), 0
    while len(unused := np.flatnonzero(remaining)):
        seed = seed if remaining[seed] else unused[0]
        scores = index.scores(seed)
        scores[seed] = np.inf
        ranked = unused[np.argsort(-scores[unused], kind="stable")]
        pieces, offset = [], 0
        for seed in _rank_duplicates_last(ranked, doc_keys):
            piece_length = min(remaining[seed], window - offset)
            pieces.append(
                _Piece(seed, lengths[seed] - remaining[seed], piece_length, offset)
            )
            remaining[seed] -= piece_length
            offset += piece_length
            if offset == window:
                break
        yield pieces


def _rank_duplicates_last(ranked: np.ndarray, doc_keys: list[int]) -> Iterator[int]:
    """Yield passages in rank order, moving those from an already seen document to the end.

    A document's duplicate is its nearest neighbour, but packing the two together would only teach
    a model to copy.
    """
    seen, duplicates = set(), []
    for passage in ranked:
        if doc_keys[passage] in seen:
            duplicates.append(passage)
        else:
            seen.add(doc_keys[passage])
            yield passage
    yield from duplicates
