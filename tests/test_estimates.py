"""Validate queries that have no exact SQL equivalent against the exact values they approximate."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from ordermill.queries import estimates
from ordermill.queries.common import ORDER_HISTORY_END
from ordermill.queries.ingest import bronze_compaction
from ordermill.queries.quality import sample_rejected_orders
from ordermill.queries.silver import BRONZE_TO_SILVER_REJECTED_SQL
from tests.comparison import assert_same_rows, fetch_sql_rows, collect_rows


@pytest.fixture(params=["awkward_tables", "large_tables", "empty_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_distinct_customers_are_within_three_percent(spark, tables):
    sql = """
        SELECT category, period, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, unnest([strftime(order_date, '%Y-%m'), 'all']) AS period
              FROM curated_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)
        GROUP BY ALL"""
    exact = {row[:3]: row[3] for row in fetch_sql_rows(sql, tables)}
    actual = {
        row[:3]: row[3]
        for row in collect_rows(estimates.approx_distinct_customers(spark, tables))
    }
    assert actual == pytest.approx(exact, rel=0.03)


def test_percentiles_are_observed_amounts_within_rank_tolerance(spark, tables):
    sql = """
        SELECT category, list(order_amount ORDER BY order_amount) FROM curated_orders
        WHERE isfinite(order_amount) GROUP BY ALL"""
    exact = dict(fetch_sql_rows(sql, tables))
    actual = collect_rows(estimates.approx_amount_percentiles(spark, tables))
    assert_same_rows(
        [row[:2] for row in actual], [(key, len(exact[key])) for key in exact]
    )
    for category, row_count, *amounts in actual:
        for quantile, amount in zip((0.5, 0.9, 0.99), amounts):
            assert amount in exact[category]
            assert (
                bisect_left(exact[category], amount)
                <= (quantile + 0.001) * row_count + 1
            )
            assert (
                bisect_right(exact[category], amount)
                >= (quantile - 0.001) * row_count - 1
            )


def test_best_sellers_include_all_heavy_hitters_with_bounded_count_error(spark, tables):
    sql = """
        SELECT product_id, count(*) FROM bronze_orders WHERE trim(product_id, ' ') <> ''
        GROUP BY ALL"""
    exact = Counter(dict(fetch_sql_rows(sql, tables)))
    actual = collect_rows(estimates.approx_best_sellers(spark, tables))
    total = exact.total()
    assert {row[0] for row in actual} >= {
        key for key in exact if exact[key] >= 0.005 * total
    }
    for product_id, estimate, total_rows in actual:
        assert total_rows == total and exact[product_id] >= 0.004 * total
        assert abs(estimate - exact[product_id]) <= 0.001 * total


def test_seen_orders_have_no_false_negatives_and_few_false_positives(spark, tables):
    sql = f"""
        SELECT order_id, count(*) FILTER (load_date > '{ORDER_HISTORY_END}') AS new_rows,
               count(*) > new_rows
        FROM bronze_orders WHERE trim(order_id, ' ') <> '' GROUP BY order_id HAVING new_rows > 0"""
    exact = {row[:2]: row[2] for row in fetch_sql_rows(sql, tables)}
    actual = collect_rows(estimates.approx_seen_orders(spark, tables))
    assert_same_rows([row[:2] for row in actual], list(exact))
    confusion_matrix = Counter((exact[row[:2]], row[2]) for row in actual)
    assert set(confusion_matrix) <= {(True, True), (False, False), (False, True)}
    assert confusion_matrix[False, True] <= 0.005 * confusion_matrix[False, False] + 1


def test_samples_up_to_twenty_rejected_orders_per_reason(spark, awkward_tables):
    rejected = Counter(
        row[:4] for row in fetch_sql_rows(BRONZE_TO_SILVER_REJECTED_SQL, awkward_tables)
    )
    counts_by_reason = Counter(row[1] for row in rejected.elements())
    sample = collect_rows(sample_rejected_orders(spark, awkward_tables))
    assert_same_rows(
        [row[:3] for row in sample],
        [
            (reason, i + 1, count)
            for reason, count in counts_by_reason.items()
            for i in range(min(count, 20))
        ],
    )
    assert Counter((row[3], row[0], *row[4:]) for row in sample) <= rejected


def test_bronze_compaction_preserves_metrics_and_writes_one_file_per_load(
    spark, awkward_tables
):
    sql = """
        SELECT load_date, count(*), count(DISTINCT order_id), count(DISTINCT pipeline_run_id),
               coalesce(sum(quantity), 0), 3, 1
        FROM bronze_orders GROUP BY load_date"""
    assert_same_rows(
        bronze_compaction(spark, awkward_tables), fetch_sql_rows(sql, awkward_tables)
    )
