"""CTEs and SQL fragments (DuckDB dialect) for each layer, shared by the ``*_SQL`` statements."""

ORDER_FIELDS = (
    "order_id, customer_id, product_id, order_date, quantity, unit_price, order_status"
)
PRODUCT_FIELDS = "product_id, product_name, category, brand"


def asc_nulls_first(columns: str) -> str:
    """Build an ORDER BY list from comma-separated columns, with nulls first to match Spark."""
    return ", ".join(f"{column} NULLS FIRST" for column in columns.split(", "))


ORDER_ARRIVAL = asc_nulls_first(
    f"load_date, source_file_name, ingestion_timestamp, {ORDER_FIELDS}"
)
PRODUCT_ARRIVAL = asc_nulls_first(
    f"load_date, source_file_name, ingestion_timestamp, {PRODUCT_FIELDS}"
)

# Raw lines from both feeds; ``doc`` holds the line if it is a JSON object, otherwise null.
LINES_CTES = r"""
archived AS (
    SELECT 'orders' AS feed, * FROM raw_order_lines
    UNION ALL SELECT 'products', * FROM raw_product_lines
),
lines AS (
    SELECT *,
           string_split(file_path, '/')[-1] AS source_file_name,
           nullif(regexp_extract(file_path, 'load_date=(\d{4}-\d\d-\d\d)', 1), '') AS load_date,
           CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{')
                THEN line_text END AS doc
    FROM archived WHERE regexp_matches(line_text, '\S')
)"""

IS_NUMBER = "IN ('BIGINT', 'UBIGINT', 'DOUBLE')"

_LINEAGE_COLUMNS = """source_file_name, TIMESTAMP '2026-03-29 01:00:00' AS ingestion_timestamp, load_date,
           'run_a' AS pipeline_run_id"""

# Parse the raw lines into ingested order and product rows.
INGEST_CTES = f"""{LINES_CTES},
order_lines AS (
    SELECT doc ->> 'order_id' AS order_id, doc ->> 'customer_id' AS customer_id,
           doc ->> 'product_id' AS product_id, doc ->> 'order_date' AS order_date,
           CASE WHEN json_type(doc, 'quantity') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(doc ->> 'quantity' AS INTEGER) END AS quantity,
           CASE WHEN json_type(doc, 'unit_price') {IS_NUMBER}
                THEN try_cast(doc ->> 'unit_price' AS DOUBLE) END AS unit_price,
           doc ->> 'order_status' AS order_status, {_LINEAGE_COLUMNS},
           concat_ws(',',
               CASE WHEN quantity IS NULL AND (doc ->> 'quantity') IS NOT NULL THEN 'quantity' END,
               CASE WHEN unit_price IS NULL AND (doc ->> 'unit_price') IS NOT NULL
                    THEN 'unit_price' END) AS bad_fields,
           CASE WHEN doc IS NULL OR bad_fields <> '' THEN line_text END AS corrupt_record,
           file_path, line_no, doc
    FROM lines WHERE feed = 'orders'
),
ingested_orders AS (SELECT * EXCLUDE (bad_fields, file_path, line_no, doc) FROM order_lines),
ingested_products AS (
    SELECT doc ->> 'product_id' AS product_id, doc ->> 'product_name' AS product_name,
           doc ->> 'category' AS category, doc ->> 'brand' AS brand, {_LINEAGE_COLUMNS},
           CASE WHEN doc IS NULL THEN line_text END AS corrupt_record
    FROM lines WHERE feed = 'products'
)"""

# Failure conditions for the ten order rules, in priority order, evaluated on the ``prepared`` CTE.
RULE_CONDITIONS = {
    "NULL_ORDER_ID": "order_id IS NULL",
    "NULL_CUSTOMER_ID": "customer_id IS NULL",
    "NULL_PRODUCT_ID": "product_id IS NULL",
    "INVALID_ORDER_DATE": "order_timestamp IS NULL",
    "NULL_QUANTITY": "quantity IS NULL",
    "INVALID_QUANTITY": "quantity <= 0",
    "NULL_UNIT_PRICE": "unit_price IS NULL",
    "INVALID_UNIT_PRICE": "unit_price <= 0",
    "INVALID_ORDER_STATUS": "clean_status NOT IN ('completed', 'pending', 'cancelled')",
    "DUPLICATE_ORDER_ID": "order_id IS NOT NULL AND arrival_no > 1",
}
_FIRST_FAILED_RULE_CASES = " ".join(
    f"WHEN {condition} THEN '{code}'" for code, condition in RULE_CONDITIONS.items()
)

# The first failed rule under the strict rule set, evaluated on the ``classified`` CTE.
STRICT_REJECTION_REASON = """CASE WHEN rejection_reason <> 'DUPLICATE_ORDER_ID' THEN rejection_reason
    WHEN order_status IS NULL THEN 'NULL_ORDER_STATUS'
    WHEN NOT isfinite(unit_price) THEN 'NON_FINITE_UNIT_PRICE'
    WHEN strftime(order_timestamp, '%Y-%m-%d') > load_date THEN 'ORDER_AFTER_LOAD'
    ELSE rejection_reason END"""


def null_if_blank(column: str) -> str:
    """Build SQL that converts empty or space-only values to null, keeping the column name."""
    return f"CASE WHEN trim({column}, ' ') <> '' THEN {column} END AS {column}"


def parse_timestamp_strict(expr: str, layout: str) -> str:
    """Build SQL to parse a timestamp; null unless it round-trips in the ``strftime`` format."""
    parsed = f"try_strptime({expr}, '{layout}')"
    formatted = f"strftime({parsed}, '{layout}')"
    return f"CASE WHEN isfinite({parsed}) AND {formatted} = {expr} THEN {parsed} END"


def loose_orders_cte(numeric_pattern: str) -> str:
    """Build the ``loose_orders`` CTE, accepting fractional and numeric-string measures."""

    def parse_number(field: str) -> str:
        return f"""CASE WHEN json_type(doc, '{field}') {IS_NUMBER}
                     OR regexp_full_match(doc ->> '{field}', '{numeric_pattern}')
                   THEN try_cast(doc ->> '{field}' AS DOUBLE) END"""

    return f"""
loose_orders AS (
    SELECT * REPLACE (CASE WHEN units BETWEEN -2147483648 AND 2147483647 THEN units END AS quantity,
                      {parse_number("unit_price")} AS unit_price)
    FROM (SELECT *, {parse_number("quantity")} AS units FROM order_lines)
)"""


def product_ctes(source: str = "bronze_products") -> str:
    """Build the ``complete`` (numbered in arrival order) and ``master`` CTEs."""
    return f"""
complete AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY {PRODUCT_ARRIVAL}) AS arrival_no
    FROM {source}
    WHERE trim(product_id, ' ') <> '' AND trim(product_name, ' ') <> ''
      AND trim(category, ' ') <> '' AND trim(brand, ' ') <> ''
),
master AS (SELECT {PRODUCT_FIELDS}, load_date FROM complete WHERE arrival_no = 1)"""


def order_ctes(source: str = "bronze_orders") -> str:
    """Build the ``cleaned``, ``prepared``, ``classified``, ``sound`` and ``rejected`` CTEs."""
    return f"""
cleaned AS (
    SELECT * REPLACE ({null_if_blank("order_id")}, {null_if_blank("customer_id")},
                      {null_if_blank("product_id")})
    FROM {source}
),
prepared AS (
    SELECT *, {parse_timestamp_strict("order_date", "%Y-%m-%d %H:%M:%S")} AS order_timestamp,
           lower(trim(order_status, ' ')) AS clean_status,
           row_number() OVER (PARTITION BY order_id ORDER BY {ORDER_ARRIVAL}) AS arrival_no,
           '{{' || concat_ws(',',
               '"order_id":' || to_json(order_id), '"customer_id":' || to_json(customer_id),
               '"product_id":' || to_json(product_id), '"order_date":' || to_json(order_date),
               '"quantity":' || quantity,
               '"unit_price":' || if(isfinite(unit_price), '', '"') || to_json(unit_price)
                               || if(isfinite(unit_price), '', '"'),
               '"order_status":' || to_json(order_status)) || '}}' AS raw_record
    FROM cleaned
),
classified AS (SELECT *, CASE {_FIRST_FAILED_RULE_CASES} END AS rejection_reason FROM prepared),
sound AS (FROM classified WHERE nullif(rejection_reason, 'DUPLICATE_ORDER_ID') IS NULL),
rejected AS (
    SELECT raw_record, rejection_reason, source_file_name, load_date, 'run_a' AS pipeline_run_id
    FROM classified WHERE rejection_reason IS NOT NULL
)"""


def select_as_curated(source: str) -> str:
    """Build a query that projects the prepared orders in ``source`` to the curated schema."""
    return f"""
    SELECT o.order_id, o.customer_id, o.product_id,
           coalesce(m.product_name, 'UNKNOWN') AS product_name,
           coalesce(m.category, 'UNKNOWN') AS category, coalesce(m.brand, 'UNKNOWN') AS brand,
           o.order_timestamp, o.order_timestamp::DATE AS order_date,
           trunc(o.quantity)::INTEGER AS quantity, o.unit_price,
           o.quantity * o.unit_price AS order_amount, o.clean_status AS order_status, o.load_date,
           'run_a' AS pipeline_run_id
    FROM {source} AS o LEFT JOIN master AS m ON o.product_id = m.product_id"""


def silver_ctes(
    orders: str = "bronze_orders", products: str = "bronze_products"
) -> str:
    """Build the product and order CTEs, followed by ``curated``."""
    valid_orders = "(FROM classified WHERE rejection_reason IS NULL)"
    return f"{product_ctes(products)},{order_ctes(orders)},\ncurated AS ({select_as_curated(valid_orders)})"


PRODUCT_CTES = product_ctes()
ORDER_CTES = order_ctes()
SILVER_CTES = silver_ctes()

IS_SALE = """order_id IS NOT NULL AND order_date IS NOT NULL AND quantity IS NOT NULL
    AND unit_price IS NOT NULL AND order_amount IS NOT NULL"""
SALES_CTE = f"sales AS (FROM curated_orders WHERE {IS_SALE})"

# Spark rounds a double's decimal string, so 8.995 becomes 9.00 although its binary value is lower.
TOTAL_SALES = """coalesce(round(try_cast(sum(order_amount)::VARCHAR AS DECIMAL(38, 18)), 2)::DOUBLE,
    sum(order_amount)) AS total_sales"""
TOTALS = f"""count(DISTINCT order_id) AS total_orders, sum(quantity)::BIGINT AS total_quantity,
    {TOTAL_SALES}"""
GOLD_TOTALS = f"""count(DISTINCT order_id)::INTEGER AS total_orders,
    sum(quantity)::INTEGER AS total_quantity, {TOTAL_SALES}"""
SELECT_PRODUCT_SALES = (
    f"SELECT order_date, product_id, product_name, category, {GOLD_TOTALS}"
)
SELECT_CATEGORY_SALES = f"SELECT order_date, category, {GOLD_TOTALS}"

GOLD_CTES = f"""{SALES_CTE},
daily_product_sales AS ({SELECT_PRODUCT_SALES} FROM sales GROUP BY ALL),
category_sales AS ({SELECT_CATEGORY_SALES} FROM sales GROUP BY ALL)"""


def to_utc(column: str) -> str:
    """Build SQL that converts a timestamp to timezone-naive UTC, keeping the column name."""
    return f"make_timestamp(epoch_us({column})) AS {column}"
