"""Tests for each catalogue query against its reference SQL, if any, with plan checks on all writes."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ordermill.queries.catalogue import QUERIES
from ordermill.session import scoped_settings
from tests.builders import LOW_THRESHOLD_CONFIG
from tests.comparison import assert_matches_sql
from tests.query_plans import assert_scales, before_each_write

MAIN_JOBS = [
    "raw_to_bronze",
    "bronze_to_silver",
    "bronze_to_silver_rejected",
    "silver_to_gold",
    "raw_to_gold",
    "rule_failure_counts",
]
CASES = [
    *((name, "awkward_tables") for name, query in QUERIES.items() if query.sql),
    *((name, "small_tables") for name in MAIN_JOBS),
    *((name, "empty_tables") for name in QUERIES),
]


def check(spark, name, folder):
    result_df = QUERIES[name].run(spark, folder)
    if QUERIES[name].sql:
        assert_matches_sql(result_df, QUERIES[name].sql, folder)
    else:
        result_df.collect()
    assert_scales(result_df)


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run the selected cases concurrently, since a single small job leaves most cores idle."""
    selected_cases = (
        item.callspec for item in request.session.items if item.parent is request.node
    )
    write_hook = before_each_write(spark, assert_scales)
    with scoped_settings(spark, LOW_THRESHOLD_CONFIG), write_hook, ThreadPoolExecutor(
        6
    ) as pool:
        return {
            (name, tables): pool.submit(
                check, spark, name, request.getfixturevalue(tables)
            )
            for name, tables in (
                (case.params["name"], case.params["tables"]) for case in selected_cases
            )
        }


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_matches_reference_sql(outcomes, name, tables):
    outcomes[name, tables].result()
