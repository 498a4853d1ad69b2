import random
from itertools import combinations

import pyarrow as pa

from ordermill.llm import queries
from ordermill.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from ordermill.llm.sketches import MinHashConfig, build_shingle_sets
from tests.comparison import assert_same_rows, collect_rows
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def shingles(text, shingle_size):
    words = corpora.tokenize(text)
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_clusters(rows, shingle_size):
    shingle_sets = {doc_id: shingles(text, shingle_size) for doc_id, text in rows}
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingle_sets.items(), 2)
        if x and 100 * len(x & y) >= 80 * len(x | y)
    ]
    cluster_ids = corpora.connected_components(shingle_sets, edges)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            cluster_ids[doc_id],
            cluster_ids[doc_id] == doc_id,
        )
        for doc_id in shingle_sets
    ]


def mutate_text(text, num_edits, seed):
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def test_odd_sketches_accurately_estimate_high_jaccard_similarity():
    originals = [generate_text(seed, 400) for seed in range(200)]
    variants = [
        mutate_text(text, 1 + seed % 24, seed) for seed, text in enumerate(originals)
    ]
    config = MinHashConfig()
    _, sketches = config.sketch(build_shingle_sets(pa.array(originals + variants), 2))
    estimates = config.similarities(sketches[:200], sketches[200:]).diagonal()
    pairs = [(shingles(a, 2), shingles(b, 2)) for a, b in zip(originals, variants)]
    errors = estimates - [len(a & b) / len(a | b) for a, b in pairs]
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.03


def test_blank_texts_produce_empty_shingle_sets():
    shingle_sets = build_shingle_sets(pa.array(["", " \n"]), 5)
    assert (
        shingle_sets.lengths.tolist() == [0, 0]
        and len(MinHashConfig().sketch(shingle_sets)[0]) == 2
    )


def test_dense_clusters_chains_and_shared_passages_match_brute_force(spark):
    passage = generate_text(1, 120)
    long_text = generate_text(2, 30_000)
    texts = [
        mutate_text(generate_text(3, 100), 3 + seed % 5, seed) for seed in range(150)
    ]
    texts += [
        " ".join(generate_text(4, 400).split()[start : start + 100])
        for start in range(0, 300, 10)
    ]
    texts += [f"{passage} {generate_text(100 + seed, 12 + seed)}" for seed in range(40)]
    texts += [
        *[generate_text(5, 50)] * 100,
        *EDGE_CASE_TEXTS * 2,
        long_text,
        mutate_text(long_text, 900, 0),
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    result_df = find_near_duplicates(
        documents(spark, rows), SimilarityConfig(2, block_bytes=60_000)
    )
    assert_same_rows(result_df, brute_force_clusters(rows, 2))


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    words = generate_text(6, 14).split()
    at_threshold, below_threshold, full_text = (
        " ".join(words[:length]) for length in (12, 10, 14)
    )
    expected_rows = [
        (1, full_text),
        (3, below_threshold),
        (4, None),
        (5, None),
        (6, ""),
        (None, full_text),
        (8, "short text"),
    ]
    duplicate_rows = [
        (2, at_threshold),
        (1, full_text),
        (7, full_text.upper()),
        (9, "short\ntext"),
        (9, "short text"),
    ]
    docs_df = with_conflicting_columns(documents(spark, expected_rows + duplicate_rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df, with_conflicting_columns(documents(spark, expected_rows))
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(drop_near_duplicates(documents(spark, []))) == []


def test_duplicate_documents_query_matches_brute_force(spark, small_tables):
    rows = corpora.read_exported_rows(small_tables, "documents", "doc_id", "text")
    assert_same_rows(
        queries.duplicate_documents(spark, small_tables), brute_force_clusters(rows, 2)
    )
