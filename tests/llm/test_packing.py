import math
import zlib
from collections import defaultdict

import numpy as np
import pytest

from ordermill.llm import queries
from ordermill.llm.bm25 import InvertedIndex, compute_term_statistics
from ordermill.llm.packing import pack_documents
from ordermill.llm.ragged import RaggedArray
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_exported_rows,
    with_conflicting_columns,
)


def group_contiguous_pieces(pieces, key_col, offset_col):
    """Group pieces by document or sequence, asserting that each group is contiguous."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == sum(
            previous.length for previous in groups[piece[key_col]]
        )
        groups[piece[key_col]].append(piece)
    return list(groups.values())


def test_index_scores_match_bm25_with_global_statistics(spark):
    passages = [[1, 1, 2], [2, 3, 3, 3], [4], [1, 3], [1, 5]]
    rows = [
        (np.array(token_ids, "<u2").tobytes(), len(token_ids)) for token_ids in passages
    ]
    passages_df = spark.createDataFrame(rows, ["ids", "length"])
    statistics = compute_term_statistics(passages_df, np.dtype("<u2"), id_limit=6)

    def compute_bm25(term, passage):
        doc_freq = sum(term in doc for doc in passages)
        term_freq = passage.count(term)
        idf = math.log(1 + (5 - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * term_freq
            * 2.2
            / (term_freq + 1.2 * (0.25 + 0.75 * len(passage) / 2.4))
        )

    index = InvertedIndex(RaggedArray.from_lists(passages[:4], np.uint16), statistics)
    assert index.scores(0) == pytest.approx(
        [compute_bm25(1, x) + compute_bm25(2, x) for x in passages[:4]]
    )


def test_packs_each_token_once_with_minimal_padding(spark, encoder, plain_ids):
    rows = [
        (doc_id, generate_text(doc_id, 1 + doc_id % 90)) for doc_id in range(100, 400)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, generate_text(0, 9000)),
        (51, "a " * 127),
    ]
    rows += [(60, generate_text(1, 20))] * 150
    pieces = pack_documents(
        with_conflicting_columns(documents(spark, rows)), encoder, 128, 64
    ).collect()
    reconstructed_docs = [
        (group[0].doc_id, group[0].doc_tokens, b"".join(piece.ids for piece in group))
        for group in group_contiguous_pieces(pieces, "doc_row", "start")
    ]
    encoded_docs = [(doc_id, np.array(plain_ids(text), "<u4")) for doc_id, text in rows]
    assert_same_rows(
        reconstructed_docs,
        [
            (doc_id, len(token_ids), token_ids.tobytes())
            for doc_id, token_ids in encoded_docs
        ],
    )
    sequence_lengths = [
        sum(x.length for x in group)
        for group in group_contiguous_pieces(pieces, "sequence_id", "offset")
    ]
    assert max(sequence_lengths) == 128 and np.mean(sequence_lengths) > 0.98 * 128


def test_sequences_group_by_topic_and_avoid_duplicate_documents(spark, encoder):
    topics = [
        "red green blue pink",
        "cat dog fox owl",
        "one two six ten",
        "oak elm ash pine",
    ]
    rng = np.random.default_rng(0)
    rows = [(n, " ".join(rng.choice(topics[n % 4].split(), 15))) for n in range(160)]
    pieces = pack_documents(documents(spark, rows * 2), encoder, window=64).collect()
    sequences = [
        [x.doc_id for x in group]
        for group in group_contiguous_pieces(pieces, "sequence_id", "offset")
    ]
    assert (
        np.mean([len({doc_id % 4 for doc_id in doc_ids}) == 1 for doc_ids in sequences])
        > 0.9
    )
    assert sum(len(set(doc_ids)) < len(doc_ids) for doc_ids in sequences) <= 1


def test_handles_empty_input_and_input_with_only_full_windows(spark, encoder):
    assert collect_rows(pack_documents(documents(spark, []), encoder)) == []
    packed_df = pack_documents(
        documents(spark, [(1, "a b c d e f g")]), encoder, window=4
    )
    assert_same_rows(
        packed_df.select("start", "length", "offset"), [(0, 4, 0), (4, 4, 0)]
    )


def test_packed_pieces_query_preserves_all_tokens(spark, small_tables, plain_ids):
    texts_by_id = dict(read_exported_rows(small_tables, "documents", "doc_id", "text"))
    pieces = queries.packed_pieces(spark, small_tables).collect()
    for group in group_contiguous_pieces(pieces, "doc_id", "start"):
        token_ids = np.array(plain_ids(texts_by_id.pop(group[0].doc_id)), "<u4")
        assert (
            sum(piece.length for piece in group)
            == group[0].doc_tokens
            == len(token_ids)
        )
        assert all(
            x.ids_crc32 == zlib.crc32(token_ids[x.start : x.start + x.length])
            for x in group
        )
    assert not texts_by_id
    min_sequences = math.ceil(sum(piece.length for piece in pieces) / 4096)
    assert (
        len(group_contiguous_pieces(pieces, "sequence_id", "offset")) == min_sequences
    )
