"""Tests for the corpus pipeline. The toxic text and credentials in this file are synthetic."""

from collections import Counter

import corpus_pipeline
from ordermill.sources.workspace import materialize
from tests.comparison import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_exported_rows,
    with_conflicting_columns,
)


def iter_stage_outputs(spark, docs_df, folder):
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, folder), name)
        yield docs_df


def test_each_stage_processes_previous_stage_output(spark, large_tables, plain_ids):
    clean_rows = [
        (n, generate_text(n, 80), ["a", "b", None][n % 3]) for n in range(10, 70)
    ]
    clean_rows += [
        *((n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS)),
        (None, "no id", "a"),
    ]
    dirty_rows = [
        (100, f"{generate_text(100, 60)} stupid worthless idiot", "a"),
        (101, f"{generate_text(10, 80)} more", "b"),
        (102, "my password=madeup123 here", "a"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*clean_rows, *dirty_rows, clean_rows[5]])
    )
    *stage_dfs, packed_df = iter_stage_outputs(spark, docs_df, large_tables)
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    stage_row_counts = (
        Counter(collect_rows(df, "doc_id", "text", "source")) for df in stage_dfs
    )
    non_toxic, deduplicated, masked, mixed = stage_row_counts
    assert non_toxic == Counter([*clean_rows, *dirty_rows[1:], clean_rows[5]])
    assert deduplicated == Counter([*clean_rows, dirty_rows[2]])
    assert masked == Counter([*clean_rows, (102, "my password=[SECRET] here", "a")])
    assert set(mixed) <= set(masked) and set(mixed.values()) == {1, 2}
    first_piece_counts = Counter(
        collect_rows(packed_df.where("start = 0"), "doc_id", "doc_tokens")
    )
    assert first_piece_counts == Counter(
        (doc_id, len(plain_ids(text))) for doc_id, text, _ in mixed.elements()
    )


def test_empty_input_returns_no_rows_at_every_stage(spark, small_tables):
    assert all(
        df.isEmpty()
        for df in iter_stage_outputs(spark, documents(spark, []), small_tables)
    )


def test_end_to_end_run_packs_each_text_under_one_doc_id(spark, small_tables):
    texts_by_id = dict(read_exported_rows(small_tables, "documents", "doc_id", "text"))
    packed_doc_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, small_tables).collect()
    }
    assert (
        len(texts_by_id) / 2
        < len(packed_doc_ids)
        == len({texts_by_id[doc_id] for doc_id in packed_doc_ids})
    )
