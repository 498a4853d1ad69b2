import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordermill.llm.columns import prefix_sums
from ordermill.llm.components import find_connected_components
from ordermill.llm.ragged import RaggedArray
from ordermill.llm.shards import Shards
from ordermill.llm.tasks import map_batches
from ordermill.llm.tiles import assign_tiles
from ordermill.llm.words import split_words
from tests.comparison import collect_rows
from tests.llm.corpora import connected_components


@settings(deadline=None)
@given(
    st.lists(
        st.text(" \t\n\x0b\x0c\r\x1c\x85\xa0abé😀", max_size=12), min_size=1, max_size=6
    )
)
def test_split_words_splits_only_on_ascii_whitespace(texts):
    words = split_words(pa.array(texts, pa.string()))
    actual = [words.distinct.take(word_ids).to_pylist() for word_ids in words.texts]
    assert actual == [
        [word.decode() for word in text.encode().split()] for text in texts
    ]


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 9), max_size=5), min_size=1, max_size=6))
def test_ragged_array_matches_list_operations(lists):
    ragged = RaggedArray.from_lists(lists, np.uint16)
    assert ragged.reduce().tolist() == [sum(row) for row in lists]
    assert ragged.tally()[0].to_arrow().to_pylist() == [
        sorted(set(row)) for row in lists
    ]
    assert (
        ragged.take(np.arange(len(lists))[::-1]).to_arrow().to_pylist() == lists[::-1]
    )
    assert (
        RaggedArray.from_binary(ragged.to_binary()[1:], np.uint16)
        .to_arrow()
        .to_pylist()
        == lists[1:]
    )


def test_map_batches_limits_batch_size(spark):
    batch_sizes_df = map_batches(
        spark.range(5000), lambda batch: {"n": [len(batch)]}, "n long", 800
    )
    assert batch_sizes_df.agg(F.sum("n"), F.max("n") <= 100).first() == (5000, True)


@pytest.mark.parametrize("length", [1, 256, 257, 1000])
def test_prefix_sums_accumulate_across_blocks(spark, length):
    sums_df = spark.range(1).select(
        prefix_sums(F.sequence(F.col("id") + 1, F.lit(length)))
    )
    assert sums_df.first()[0] == list(accumulate(range(1, length + 1)))


def test_connected_components_merge_across_edge_groups(spark):
    rng = random.Random(1)
    chain = rng.sample(range(200), 200)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(500, 700)),
        (-5, 300),
        (7, 7),
    ]
    labels_df = find_connected_components(
        spark.createDataFrame(edges), links_per_group=60
    )
    expected = connected_components({node for edge in edges for node in edge}, edges)
    assert sorted(collect_rows(labels_df)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_tiles_have_bounded_size_and_cover_each_candidate_pair_once(spark):
    columns = "id", "if(id < 140, 0, id % 2 + 1) AS g", "id % 3 = 0 AS is_core"
    df = spark.range(150).selectExpr(*columns)
    tiles = defaultdict(list)
    for row in assign_tiles(df, "g", F.lit(1), capacity=10).collect():
        tiles[row.tile].append(row)
    pair_counts = Counter(
        (a.id, b.id)
        for tile in tiles.values()
        for a, b in combinations(sorted(tile), 2)
        if a.is_left and b.is_right or b.is_left and a.is_right
    )
    pairs = combinations(df.collect(), 2)
    assert pair_counts == Counter(
        (a.id, b.id) for a, b in pairs if a.g == b.g and (a.is_core or b.is_core)
    )
    assert max(map(len, tiles.values())) <= 35


def test_sharding_splits_skewed_group_and_combines_small_groups(spark):
    df = spark.range(9000).selectExpr("id", "if(id % 3 = 0, 7, id % 100) AS g")
    shards = Shards.measure(df, "g", 100, F.lit(1), capacity=1000)
    assignments = collect_rows(shards.assign(df, "g", F.xxhash64("id")), "g", "shard")
    shard_sizes = Counter(shard for _, shard in assignments)
    assert len(shard_sizes) == 9 and max(shard_sizes.values()) < 1150
    assert all(shard in shards.of_groups()[group] for group, shard in set(assignments))
