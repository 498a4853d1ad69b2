"""Tests for generic operators against brute-force results, on the default and hot-key code paths."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import accumulate, combinations, permutations

import pytest
from pyspark.sql import functions as F

from ordermill.operators import windows
from ordermill.operators.bloom import build_filter, probe_filter
from ordermill.operators.components import connected_components
from ordermill.operators.dedup import flag_repeats, keep_first, keep_last
from ordermill.operators.flatten import flatten
from ordermill.operators.itemsets import find_frequent_itemsets
from ordermill.operators.joins import join_dimension, join_as_of
from ordermill.operators.medians import compute_exact_medians
from ordermill.operators.partners import find_top_cooccurring_items
from ordermill.operators.sampling import sample_per_group
from ordermill.operators.skew import detect_hot_keys
from tests.builders import create_df
from tests.comparison import assert_same_rows, collect_rows


def make_groups():
    """Return sorted values by key, with two hot keys: a null key and one with mostly duplicates."""
    randrange = random.Random(1).randrange
    groups = {f"k{i}": [randrange(9) for _ in range(1 + i % 4)] for i in range(40)}
    groups |= {
        "hot": [5] * 70 + [randrange(999) for _ in range(61)],
        None: list(range(50, 150)),
    }
    return {key: sorted(values) for key, values in groups.items()}


def make_baskets():
    """Return many small baskets and a few large ones, including duplicate large baskets."""
    rng = random.Random(2)
    items = [f"i{i:02}" for i in range(30)]
    baskets = [rng.sample(items[10:20], rng.randint(1, 4)) for _ in range(40)]
    baskets += [rng.sample(items, 14) for _ in range(5)] + [items[20:]] * 3
    return [sorted(basket) for basket in baskets]


GROUPS, BASKETS = make_groups(), make_baskets()


@pytest.fixture
def grouped(spark):
    rows = [(key, value) for key, values in GROUPS.items() for value in values]
    random.Random(3).shuffle(rows)
    return create_df(spark, "key string, value long", rows)


@pytest.fixture
def members(spark):
    rows = [(f"b{i}", item) for i, basket in enumerate(BASKETS) for item in basket]
    return create_df(spark, "basket string, item string", rows)


def test_detects_hot_keys_only_above_threshold(grouped, request):
    assert not detect_hot_keys(grouped, "key").hot
    request.getfixturevalue("low_limits")
    assert len(detect_hot_keys(grouped, "key").hot) == 2


def test_keep_first_and_keep_last_sort_nulls_first(spark):
    df = create_df(
        spark, "key string, value long", [("a", 1), ("a", None), (None, 2), (None, 2)]
    )
    assert_same_rows(keep_first(df, ["key"], ["value"]), [("a", None), (None, 2)])
    assert_same_rows(keep_last(df, ["key"], ["value"]), [("a", 1), (None, 2)])


@pytest.mark.usefixtures("either_limits")
def test_flags_duplicates_after_first_row_per_key(grouped):
    flagged_df = flag_repeats(
        grouped, detect_hot_keys(grouped, "key"), ["value"], "is_repeat"
    )
    expected = [
        (key, value, i > 0) for key in GROUPS for i, value in enumerate(GROUPS[key])
    ]
    assert_same_rows(flagged_df, expected)


@pytest.mark.usefixtures("either_limits")
def test_window_functions_span_block_boundaries(grouped):
    value_col = F.col("value")
    result_df = windows.apply_group_windows(
        grouped,
        detect_hot_keys(grouped, "key"),
        ["value"],
        place=windows.row_number(),
        through=windows.running_sum(value_col),
        total=windows.group_sum(value_col),
        first=windows.first_row("value"),
        before=windows.previous_row("value"),
        after=windows.next_row("value"),
    )
    expected = []
    for key, values in GROUPS.items():
        window_values = zip(
            values, accumulate(values), [None, *values], [*values[1:], None]
        )
        for row_number, (value, running_sum, lag, lead) in enumerate(
            window_values, start=1
        ):
            expected.append(
                (key, value, row_number, running_sum, sum(values), values[0], lag, lead)
            )
    unnested_cols = (
        F.col(name)["value"].alias(name) for name in ("first", "before", "after")
    )
    assert_same_rows(
        result_df.select("key", "value", "place", "through", "total", *unnested_cols),
        expected,
    )


@pytest.mark.usefixtures("low_limits")
def test_global_row_number_is_ordered_across_blocks(grouped):
    numbered_df = windows.apply_global_windows(
        grouped, [F.desc("value")], place=windows.row_number()
    )
    assert len(numbered_df.inputFiles()) > 1
    values = sorted(
        (value for values in GROUPS.values() for value in values), reverse=True
    )
    assert_same_rows(
        numbered_df.select("place", "value"), list(enumerate(values, start=1))
    )


@pytest.mark.usefixtures("either_limits")
def test_medians_are_exact(grouped):
    expected = [
        (key, len(values), float(statistics.median(values)))
        for key, values in GROUPS.items()
    ]
    assert_same_rows(compute_exact_medians(grouped, "key", "value"), expected)


def test_dimension_join_preserves_facts_and_never_matches_null_keys(spark):
    facts_df = create_df(
        spark, "n int, key string", [(1, "a"), (1, "a"), (2, "A"), (3, None)]
    )
    dimension_df = create_df(
        spark, "key string, label string", [("a", "found"), (None, "never")]
    )
    expected = [(1, "a", "found"), (1, "a", "found"), (2, "A", None), (3, None, None)]
    assert_same_rows(join_dimension(facts_df, dimension_df, "key"), expected)


def test_as_of_join_matches_latest_effective_version(spark):
    versions = [
        ("a", None, "always"),
        ("a", 3, "third"),
        ("b", 2, "second"),
        ("b", 4, None),
    ]
    expected = [
        ("a", 1, "always"),
        ("a", 3, "third"),
        ("a", 3, "third"),
        ("a", 9, "third"),
    ]
    expected += [("b", 1, None), ("b", 3, "second"), ("b", 4, None), ("c", 5, None)]
    facts_df = create_df(spark, "key string, day int", [row[:2] for row in expected])
    history_df = create_df(spark, "key string, day int, label string", versions)
    joined_df = join_as_of(facts_df, history_df, "key", "day", into="version")
    assert_same_rows(joined_df.select("key", "day", "version.label"), expected)


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = random.Random(4).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(400, 450))]
    edges += [(600, 601), (601, 602), (602, 600), (601, 600), (700, 700)]
    components = [range(300), [*range(400, 450), 500], [600, 601, 602]]
    expected = [
        (node, component[0], len(component))
        for component in components
        for node in component
    ]
    assert_same_rows(
        connected_components(create_df(spark, "a int, b int", edges)), expected
    )


@pytest.mark.usefixtures("either_limits")
def test_top_cooccurring_items_match_brute_force(members):
    pair_counts = Counter(
        pair for basket in BASKETS for pair in permutations(basket, 2)
    )
    top_by_item = defaultdict(list)
    for (item, other_item), count in sorted(
        pair_counts.items(), key=lambda kv: (-kv[1], kv[0])
    ):
        if count >= 2 and len(top_by_item[item]) < 3:
            top_by_item[item].append(
                (item, other_item, count, len(top_by_item[item]) + 1)
            )
    expected = [row for rows in top_by_item.values() for row in rows]
    assert_same_rows(find_top_cooccurring_items(members, k=3, min_shared=2), expected)


@pytest.mark.usefixtures("either_limits")
def test_frequent_itemsets_match_brute_force(members):
    subset_iterators = (
        combinations(basket, size) for basket in BASKETS for size in (2, 3, 4)
    )
    support_counts = Counter(
        itemset for subsets in subset_iterators for itemset in subsets
    )
    expected = [
        (list(itemset), count)
        for itemset, count in support_counts.items()
        if count >= 3
    ]
    assert_same_rows(
        find_frequent_itemsets(members, max_size=4, min_baskets=3), expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = build_filter(spark.range(20_000), "id")
    matches_df = probe_filter(spark.range(40_000), "id", bloom_filter, "maybe").where(
        "maybe"
    )
    counts = dict(collect_rows(matches_df.groupBy(F.col("id") < 20_000).count()))
    assert counts[True] == 20_000 and counts.get(False, 0) < 60


def test_empty_bloom_filter_matches_nothing(spark):
    probed_df = probe_filter(
        spark.range(2), "id", build_filter(spark.range(0), "id"), "maybe"
    )
    assert_same_rows(probed_df, [(0, False), (1, False)])


def test_sample_depends_on_seed_not_partitioning(grouped):
    sampled_rows = collect_rows(sample_per_group(grouped, "key", 3, seed=1))
    assert_same_rows(
        sample_per_group(grouped.repartition(3), "key", 3, seed=1), sampled_rows
    )
    assert set(collect_rows(sample_per_group(grouped, "key", 3, seed=2))) != set(
        sampled_rows
    )
    for key, values in GROUPS.items():
        _, sampled_values, row_numbers, group_sizes = zip(
            *(row for row in sampled_rows if row[0] == key)
        )
        assert sorted(row_numbers) == list(range(1, min(3, len(values)) + 1))
        assert Counter(sampled_values) <= Counter(values) and set(group_sizes) == {
            len(values)
        }


def test_duplicate_and_distinct_rows_are_sampled_uniformly(spark):
    # Each of the 1,000 groups has ten duplicate rows with value 0 and ten with distinct values.
    df = spark.range(20_000).selectExpr(
        "id DIV 20 AS key", "greatest(id % 20 - 9, 0) AS value"
    )
    sample_counts = Counter(
        collect_rows(sample_per_group(df, "key", 4, seed=0), "value")
    )
    assert sample_counts[0,] == pytest.approx(2_000, abs=120)
    assert all(
        sample_counts[value,] == pytest.approx(200, abs=55) for value in range(1, 11)
    )


def test_flatten_explodes_outer_arrays_first(spark):
    ddl = "`a.b` struct<c struct<d int>>, boxes array<struct<items array<int>>>, tags array<int>"
    boxes = [{"items": [7, None]}, None]
    nested_df = create_df(spark, ddl, [({"c": {"d": 1}}, boxes, []), (None, [], None)])
    flat_df = flatten(nested_df, expand={"boxes": "box_no", "boxes_items": "item_no"})
    assert flat_df.columns == ["a.b_c_d", "box_no", "item_no", "boxes_items", "tags"]
    expected = [
        (1, 1, 1, 7, []),
        (1, 1, 2, None, []),
        (1, 2, None, None, []),
        (None,) * 5,
    ]
    assert_same_rows(flat_df, expected)


@pytest.mark.parametrize(
    ("ddl", "expand", "complaint"),
    [
        ("a struct<b int>, A_B int", {}, "clash"),
        ("a array<struct<b int>>, a_b int", {"a": "no"}, "clash"),
        ("a array<int>, no int", {"a": "no"}, "clash"),
        ("a int", {"a": "no"}, "no list named"),
    ],
)
def test_flatten_rejects_name_collisions_and_unknown_arrays(
    spark, ddl, expand, complaint
):
    with pytest.raises(ValueError, match=complaint):
        flatten(create_df(spark, ddl, []), expand)
