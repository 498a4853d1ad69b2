"""Business reports over curated orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.queries import sql_steps as sql
from ordermill.queries.common import curated_orders
from ordermill.reports import baskets, categories, customers, overview, products

_MONTH = "date_trunc('month', order_date)::DATE AS order_month"

_CALENDAR = f"""{sql.SALES_CTE},
calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS day
    FROM sales
)"""

_CATEGORY_DAYS = f"""{_CALENDAR},
category_days AS (
    SELECT c.category, day AS order_date, count(DISTINCT order_id) AS total_orders,
           round(coalesce(sum(order_amount), 0), 2) AS total_sales
    FROM (SELECT DISTINCT category, unnest((SELECT list(day) FROM calendar)) AS day
          FROM (SELECT DISTINCT category FROM sales)) AS c
    LEFT JOIN sales ON day = order_date AND c.category IS NOT DISTINCT FROM sales.category
    GROUP BY c.category, day
)"""

_BASKETS = """
items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, order_date) AS basket, product_id
    FROM curated_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND product_id IS NOT NULL
)"""


def daily_sales_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily KPIs: orders, customers, sales by status and month-to-date sales."""
    return overview.build_daily_dashboard(curated_orders(spark, folder))


DAILY_SALES_DASHBOARD_SQL = f"""WITH {sql.SALES_CTE}
SELECT order_date, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_id) AS customers, {sql.TOTAL_SALES},
       round(sum(if(order_status = 'completed', order_amount, 0)), 2) AS completed_sales,
       round(sum(if(order_status = 'pending', order_amount, 0)), 2) AS pending_sales,
       round(sum(if(order_status = 'cancelled', order_amount, 0)), 2) AS cancelled_sales,
       round(sum(if(order_status IN ('completed', 'pending', 'cancelled'), 0, order_amount)), 2)
           AS other_sales,
       round(sum(sum(order_amount)) OVER (
           PARTITION BY date_trunc('month', order_date) ORDER BY order_date
       ), 2) AS month_to_date_sales,
       total_sales / total_orders AS average_order_value
FROM sales GROUP BY order_date"""


def management_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up sales by month, category and brand, with subtotals and a grand total."""
    return overview.build_management_rollup(curated_orders(spark, folder))


MANAGEMENT_ROLLUP_SQL = f"""WITH {sql.SALES_CTE}
SELECT (3 - bit_count(grouping(order_month, category, brand)))::INTEGER AS detail_level,
       order_month, category, brand, {sql.TOTALS}, count(DISTINCT customer_id) AS customers
FROM (SELECT *, {_MONTH} FROM sales)
GROUP BY ROLLUP (order_month, category, brand) HAVING count(*) > 0"""


def category_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Return each category's daily sales rank and share."""
    return categories.compare_categories(curated_orders(spark, folder))


CATEGORY_COMPARISON_SQL = f"""WITH {sql.GOLD_CTES}
SELECT order_date, category, total_sales,
       (rank() OVER (PARTITION BY order_date ORDER BY total_sales DESC))::INTEGER AS sales_rank,
       cents / nullif(sum(cents) OVER (PARTITION BY order_date), 0) AS sales_share
FROM (SELECT *, round(total_sales * 100) AS cents FROM category_sales)"""


def category_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Return gap-filled daily sales per category with a seven-day moving average."""
    return categories.compute_moving_average(curated_orders(spark, folder))


CATEGORY_MOVING_AVERAGE_SQL = f"""WITH {_CATEGORY_DAYS}
SELECT category, order_date, total_sales,
       avg(total_sales) OVER (series ROWS 6 PRECEDING) AS average_7d,
       lag(total_sales, 7) OVER series AS week_ago_sales
FROM category_days WINDOW series AS (PARTITION BY category ORDER BY order_date)"""


def category_monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute month-over-month sales growth per category."""
    return categories.compute_monthly_growth(curated_orders(spark, folder))


CATEGORY_MONTHLY_GROWTH_SQL = f"""WITH {sql.SALES_CTE},
months AS (SELECT {_MONTH}, category, {sql.TOTALS} FROM sales GROUP BY ALL)
SELECT this.*, previous.total_sales AS previous_sales,
       this.total_sales / nullif(previous.total_sales, 0) AS growth_factor
FROM months AS this LEFT JOIN months AS previous
  ON this.category IS NOT DISTINCT FROM previous.category
 AND this.order_month = previous.order_month + INTERVAL 1 MONTH"""


def category_sales_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Flag anomalous daily order counts per category against a trailing four-week baseline."""
    return categories.detect_order_anomalies(curated_orders(spark, folder))


CATEGORY_SALES_ANOMALIES_SQL = f"""WITH {_CATEGORY_DAYS}
SELECT category, order_date, total_orders, avg(total_orders) OVER weeks AS baseline_mean,
       stddev_samp(total_orders) OVER weeks AS baseline_stddev,
       CASE WHEN total_orders > baseline_mean + 3 * baseline_stddev + 1e-9 THEN 'high'
            WHEN total_orders < baseline_mean - 3 * baseline_stddev - 1e-9 THEN 'low'
            ELSE 'none' END AS anomaly
FROM category_days
WINDOW weeks AS (
    PARTITION BY category ORDER BY order_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER weeks = 28"""


def product_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's change in sales since its previous day with sales."""
    return products.compute_sales_trend(curated_orders(spark, folder))


PRODUCT_SALES_TREND_SQL = f"""WITH {sql.SALES_CTE}
SELECT *, lag(order_date) OVER series AS previous_date,
       lag(total_sales) OVER series AS previous_sales,
       round(total_sales - previous_sales, 2) AS sales_change
FROM (SELECT product_id, order_date, sum(quantity)::BIGINT AS total_quantity, {sql.TOTAL_SALES}
      FROM sales GROUP BY ALL)
WINDOW series AS (PARTITION BY product_id ORDER BY order_date)"""


def top_products_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten products by sales for each category and month."""
    return products.get_top_products(curated_orders(spark, folder))


TOP_PRODUCTS_BY_CATEGORY_SQL = f"""WITH {sql.SALES_CTE}
SELECT order_month, category,
       row_number() OVER (
           PARTITION BY order_month, category ORDER BY total_sales DESC, product_id NULLS FIRST
       )::INTEGER AS sales_rank,
       product_id, total_orders, total_quantity, total_sales
FROM (SELECT {_MONTH}, category, product_id, {sql.TOTALS} FROM sales GROUP BY ALL)
QUALIFY sales_rank <= 10"""


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Rank products by sales and assign ABC classes at 80% and 95% of cumulative sales."""
    return products.assign_abc_classes(curated_orders(spark, folder))


PRODUCT_ABC_CLASSES_SQL = f"""WITH {sql.SALES_CTE},
sold AS (
    SELECT product_id, {sql.TOTAL_SALES}, round(total_sales * 100) AS cents
    FROM sales WHERE product_id IS NOT NULL
    GROUP BY product_id HAVING total_sales > 0 AND isfinite(total_sales)
),
ranked AS (
    SELECT *, row_number() OVER chart AS sales_rank, sum(cents) OVER chart AS through,
           sum(cents) OVER () AS whole
    FROM sold WINDOW chart AS (ORDER BY total_sales DESC, product_id)
)
SELECT product_id, total_sales, sales_rank, through / whole AS cumulative_share,
       CASE WHEN (through - cents) / whole < 0.8 THEN 'A'
            WHEN (through - cents) / whole < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked"""


def product_trend_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear trend to each product's daily units to find growing and declining products."""
    return products.fit_linear_trend(curated_orders(spark, folder))


PRODUCT_TREND_FIT_SQL = f"""WITH {_CALENDAR},
series AS (
    SELECT p.product_id, day - (SELECT min(day) FROM calendar) AS x, sum(quantity) AS units
    FROM (SELECT product_id, unnest((SELECT list(day) FROM calendar)) AS day
          FROM (SELECT DISTINCT product_id FROM sales WHERE product_id IS NOT NULL)) AS p
    LEFT JOIN sales ON p.product_id = sales.product_id AND day = order_date
    GROUP BY p.product_id, day
)
SELECT product_id, count(units)::INTEGER AS selling_days, sum(units)::BIGINT AS total_quantity,
       if(count(*) > 1, round(regr_slope(coalesce(units, 0), x), 6) + 0.0, NULL) AS slope,
       if(count(*) > 1, round(regr_intercept(coalesce(units, 0), x), 6) + 0.0, NULL) AS intercept
FROM series GROUP BY product_id"""


def customer_value(spark: SparkSession, folder: str) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) and the top category per customer."""
    return customers.compute_customer_value(curated_orders(spark, folder))


CUSTOMER_VALUE_SQL = f"""WITH {sql.SALES_CTE},
favourites AS (
    SELECT customer_id, any_value(category ORDER BY total_sales DESC, category) AS top_category
    FROM (SELECT customer_id, category, {sql.TOTAL_SALES} FROM sales GROUP BY ALL) GROUP BY ALL
)
SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       ((SELECT max(order_date) FROM sales) - max(order_date))::INTEGER AS recency_days,
       {sql.TOTALS}, top_category
FROM sales JOIN favourites USING (customer_id) GROUP BY customer_id, top_category"""


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly retention for customer cohorts defined by first order week."""
    return customers.compute_cohort_retention(curated_orders(spark, folder))


CUSTOMER_COHORT_RETENTION_SQL = """
WITH visits AS (
    SELECT DISTINCT customer_id, date_trunc('week', order_date)::DATE AS week,
           min(week) OVER (PARTITION BY customer_id) AS cohort_week
    FROM curated_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
grid AS (
    SELECT cohort_week, cohort_size,
           unnest(generate_series(cohort_week, last_week, INTERVAL 7 DAY))::DATE AS week
    FROM (SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size,
                 max(max(week)) OVER () AS last_week
          FROM visits GROUP BY cohort_week)
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_since, cohort_size,
       count(customer_id) AS active_customers, count(customer_id) / cohort_size AS retention
FROM grid LEFT JOIN visits USING (cohort_week, week) GROUP BY cohort_week, week, cohort_size"""


def shopping_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each customer's orders; a gap of 30 minutes or more starts a new session."""
    return customers.sessionize_orders(curated_orders(spark, folder))


SHOPPING_SESSIONS_SQL = f"""WITH {sql.SALES_CTE},
timed AS (
    SELECT * REPLACE ({sql.to_utc("order_timestamp")}) FROM sales
    WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL
),
paused AS (
    SELECT *, lag(order_timestamp) OVER (PARTITION BY customer_id ORDER BY order_timestamp)
                  > order_timestamp - INTERVAL 30 MINUTE AS goes_on
    FROM timed
),
numbered AS (
    SELECT *, sum(if(goes_on, 0, 1)) OVER (PARTITION BY customer_id ORDER BY order_timestamp) AS no
    FROM paused
)
SELECT customer_id, no::BIGINT AS session_no, min(order_timestamp) AS session_start,
       max(order_timestamp) AS session_end, count(*) AS order_rows,
       sum(quantity)::BIGINT AS total_quantity, {sql.TOTAL_SALES}
FROM numbered GROUP BY customer_id, no"""


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's top five co-purchased products (same customer, same day)."""
    return baskets.find_products_bought_together(curated_orders(spark, folder))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""WITH {_BASKETS},
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM items)
SELECT a.product_id,
       (row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id))::INTEGER
           AS partner_rank,
       b.product_id AS partner_id, count(*) AS shared_baskets, count(*) / a.baskets AS confidence,
       confidence / (b.baskets / (SELECT max(basket) FROM items)) AS lift
FROM counted AS a JOIN counted AS b ON a.basket = b.basket AND a.product_id <> b.product_id
GROUP BY a.product_id, a.baskets, b.product_id, b.baskets HAVING count(*) >= 2
QUALIFY partner_rank <= 5"""


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent itemsets of two to four products in same-day customer baskets."""
    return baskets.find_frequent_bundles(curated_orders(spark, folder))


FREQUENT_PRODUCT_SETS_SQL = f"""WITH RECURSIVE {_BASKETS},
subsets(basket, ids) AS (
    SELECT basket, [product_id] FROM items
    UNION ALL
    SELECT basket, list_append(ids, product_id) FROM subsets JOIN items USING (basket)
    WHERE len(ids) < 4 AND product_id > ids[-1]
)
SELECT ids[1] AS product_1, ids[2] AS product_2, ids[3] AS product_3, ids[4] AS product_4,
       len(ids)::INTEGER AS set_size, count(*) AS baskets,
       count(*) / (SELECT max(basket) FROM items) AS support
FROM subsets WHERE len(ids) > 1 GROUP BY ids HAVING count(*) >= 3"""
