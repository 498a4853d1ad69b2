import zlib
from itertools import accumulate, product
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from ordermill.llm import queries
from ordermill.llm.encoding import TextEncoder, tokenizer_file
from ordermill.llm.token_store import OrcLayout, write_token_store
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_exported_rows,
    with_conflicting_columns,
)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_matches_tokenizer_regardless_of_cache_state(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = TextEncoder(tokenizer_file(name), end_id=2, memo_bytes=30_000)
    for seed in range(8):
        texts = [
            *EDGE_CASE_TEXTS[1:],
            generate_text(seed, 300),
            generate_text(seed + 1, 300).title(),
        ]
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
        ]
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected


def test_case_and_punctuation_variants_of_cached_word_skip_tokenizer(plain_ids):
    encoder = TextEncoder(tokenizer_file("word_bpe_49k.json"), end_id=2)
    encoder.encode(pa.array(["kettle , . ?!"]))
    text = "Kettle, KETTLE. kettle?! keTTle"
    with patch.object(encoder, "_tokenizer") as mock_tokenizer:
        assert encoder.encode(pa.array([text]))[0].tolist() == list(plain_ids(text))
    assert not mock_tokenizer.mock_calls


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_matches_tokenizer_on_mixed_case_and_punctuation(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    parts = [
        "",
        "It",
        "s",
        "'",
        ".",
        ",",
        "?!",
        "$_",
        "Éß",
        "İ",
        "\u0301",
        "7",
        "<|endoftext|>",
    ]
    texts = ["".join(word) for word in product(parts, repeat=4)]
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]
    encoded = TextEncoder(tokenizer_file(name), end_id=2).encode(pa.array(texts))
    assert [ids.tolist() for ids in encoded] == expected


def test_batch_of_blank_texts_encodes_to_end_ids(encoder):
    assert encoder.encode(pa.array(["", " "])).to_arrow().to_pylist() == [[2], [2]]


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, encoder, plain_ids):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (-4, generate_text(0, 40_000)),
        *[(3, "again")] * 40,
    ]
    store = write_token_store(
        with_conflicting_columns(documents(spark, rows)), str(tmp_path), encoder
    )
    joined_df = store.tokens().join(
        store.offsets().select("position", "start"), "position"
    )
    starts, doc_ids, token_ids = zip(
        *sorted(collect_rows(joined_df, "start", "doc_id", "ids"))
    )
    assert_same_rows(
        list(zip(doc_ids, token_ids)),
        [(doc_id, plain_ids(text)) for doc_id, text in rows],
    )
    assert doc_ids == (None, *sorted(doc_ids[1:]))
    assert starts == tuple(accumulate(map(len, token_ids[:-1]), initial=0))


def test_lookup_scans_one_row_group_on_hit_and_none_on_miss(
    spark, tmp_path, encoder, plain_ids
):
    rows = [(2 * i, generate_text(i, 60)) for i in range(8000)]
    layout = OrcLayout(stripe_bytes=1 << 16)
    store = write_token_store(documents(spark, rows), str(tmp_path), encoder, layout)
    files = [orc.ORCFile(path) for path in sorted((tmp_path / "tokens").glob("*.orc"))]
    assert sum(orc_file.nstripes for orc_file in files) >= 8
    assert [x for orc_file in files for x in orc_file.read()["doc_id"].to_pylist()] == [
        x for x, _ in rows
    ]

    def lookup(doc_id):
        tokens_df = store.tokens([doc_id])
        token_ids = [row.ids for row in tokens_df.collect()]
        scan = tokens_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return token_ids, scan.metrics().apply("numOutputRows").value()

    token_ids, rows_scanned = lookup(5000)
    assert (
        token_ids == [plain_ids(rows[2500][1])] and rows_scanned <= layout.index_stride
    )
    # An odd ID falls within a row group's min/max range, so only the Bloom filter can prune the group.
    assert lookup(5001) == ([], 0)


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path, encoder):
    store = write_token_store(documents(spark, []), str(tmp_path), encoder)
    assert collect_rows(store.tokens()) == collect_rows(store.offsets()) == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(documents(spark, [(1, "a")]), str(tmp_path), encoder)


def test_stored_token_ids_query_matches_tokenizer(spark, small_tables, plain_ids):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_exported_rows(small_tables, "documents", "doc_id", "text")
    ):
        token_ids = np.array(plain_ids(text), "<u4")
        expected.append((doc_id, start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert_same_rows(queries.stored_token_ids(spark, small_tables), expected)
