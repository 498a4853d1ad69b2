import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ordermill.llm import presets, queries
from ordermill.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.comparison import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    read_exported_rows,
    with_conflicting_columns,
    tokenize,
)
from tests.query_plans import get_physical_plan

SOURCES = ["hot", "B", "hot", "a", None, "é", "hot", "\uffff", "😀", ""]
ROWS = [(n, "w " * (1 + n * 7 % 40), SOURCES[n % 10]) for n in range(600)]
ROWS += [(1000 + n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
ROWS += [(2000, None, "wordless"), (None, "no id", "a"), (2001, "w " * 3000, "hot")]


def expected_source_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        scale = (1.5 * sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if scale * weights[source] > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            del weights[source]


def assert_meets_targets(plan_rows, input_rows):
    doc_metadata = {
        doc_id: (source, len(tokenize(text))) for doc_id, text, source in input_rows
    }
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        assert row["size"] == doc_metadata[row.doc_id][1]
        rows_by_source[doc_metadata[row.doc_id][0]].append(row)
    assert len(plan_rows) == len(input_rows)
    source_sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    for source, target in expected_source_targets(source_sizes).items():
        rows, sampling_rate = rows_by_source[source], target / (
            source_sizes[source] or 1
        )
        assert all(
            (x.source_size, x.target) == (source_sizes[source], pytest.approx(target))
            for x in rows
        )
        assert {row.copies for row in rows} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        assert abs(sum(row.copies for row in rows) - sampling_rate * len(rows)) < 1
        assert abs(sum(x.copies * x["size"] for x in rows) - target) <= max(
            x["size"] for x in rows
        )


def test_plan_meets_targets_with_edge_case_and_duplicate_rows(spark):
    rows = ROWS + [ROWS[0]] * 300
    plan_df = plan_mix(documents(spark, rows), presets.mix_config())
    assert_meets_targets(plan_df.select("row.doc_id", "*").collect(), rows)


def test_mix_replicates_rows_as_planned_regardless_of_partitioning(spark):
    docs_df = with_conflicting_columns(documents(spark, ROWS, partitions=7))
    mixed_df = mix_sources(docs_df, presets.mix_config())
    plan_df = plan_mix(documents(spark, ROWS[::-1], partitions=1), presets.mix_config())
    assert mixed_df.dtypes == docs_df.dtypes and set(collect_rows(mixed_df)) <= set(
        collect_rows(docs_df)
    )
    expected_counts = Counter(dict(collect_rows(plan_df, "row.doc_id", "copies")))
    assert Counter(row[0] for row in collect_rows(mixed_df)) == expected_counts
    assert not re.search("Python|InArrow|InPandas", get_physical_plan(mixed_df))


def test_weights_can_be_derived_from_source_size(spark):
    docs_df = documents(spark, [(1, "w " * 100, "large"), (2, "w " * 25, "small")])
    plan_df = plan_mix(
        docs_df, MixConfig(F.sqrt("source_size"), volume=1.2, max_repeats=4)
    )
    assert dict(collect_rows(plan_df, "row.doc_id", "target")) == pytest.approx(
        {1: 100, 2: 50}
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(mix_sources(documents(spark, []), presets.mix_config())) == []


def test_source_mix_query_meets_targets(spark, small_tables):
    plan_rows = queries.source_mix(spark, small_tables).collect()
    assert_meets_targets(
        plan_rows,
        read_exported_rows(small_tables, "documents", "doc_id", "text", "source"),
    )
    assert all(row.taken == row.copies * row["size"] for row in plan_rows)
