"""Generate small Parquet test tables with frequent edge-case values and one hot key.

All IDs, names and malformed lines are synthetic.
"""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from ordermill import schemas
from ordermill.schemas import DOUBLE, INT, STRING, build_schema

NESTED_ORDERS_SCHEMA = build_schema(
    order_id=STRING,
    order_date=STRING,
    order_status=STRING,
    customer=build_schema(id=STRING, address=build_schema(town=STRING, region=STRING)),
    basket=ArrayType(build_schema(product_id=STRING, quantity=INT, unit_price=DOUBLE)),
    coupons=ArrayType(STRING),
    load_date=STRING,
)

_BLANKS = (None, "", "  ")
_INVALID_TIMESTAMPS = (
    None,
    "",
    "2026-02-30 10:00:00",
    "2026-03-01 24:00:00",
    "2026-03-01 10:00:60",
    "2026-03-01",
    "2026-03-01T10:00:00",
    " 2026-03-01 10:00:00",
    "2026-03-01 10:00:00\n",
    "2026-3-1 10:00:00",
    "01/03/2026 10:00:00",
    "31/02/2026 10:00:00",
    "epoch",
    "1969-12-31 23:59:59",
)
_ORDER_LOAD_DATES = (
    None,
    "2026-02-15",
    "2026-02-21",
    "2026-03-02",
    "2026-03-07",
    "2026-03-08",
    "late",
)
_PRODUCT_LOAD_DATES = (None, "2025-12-01", "2025-12-31", "2026-03-01", "2026-03-03")
_FOLDERS = (
    "load_date=unknown",
    "load_date=2026-03-19",
    "load_date=2026-03-19/again/load_date=2026-03-30",
    "load_date=2026-03-22",
    "load_date=2026-03-27",
)
_RUN_IDS = ("run_20260207_01", "run_20260208_01")
_EDGE_CASE_QUANTITIES = (None, "3", "-1", " 3", "few", 2.5, 0.5, 2.0, True, 2**31, [1])
_FILE_NAMES = (
    "part_10.json",
    "part_9.json",
    "with space+plus%20.json",
    "_hidden.json.gz",
)
_MALFORMED_LINES = (
    "",
    " \t",
    "{",
    "[]",
    '[{"order_id":"O1"}]',
    "null",
    "7",
    "{}",
    '{"a":1} {"a":2}',
)


class _EdgeCaseGenerator(random.Random):
    def mostly(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.12 else default

    def key(self, prefix: str, cardinality: int):
        valid_key = (
            f"{prefix}{0 if self.random() < 1 / 3 else self.randrange(cardinality)}"
        )
        return self.mostly(
            valid_key,
            *_BLANKS,
            "\t",
            f" {valid_key}",
            valid_key.lower(),
            "Ａ",
            "\U0001f4e6",
        )

    def order(self) -> dict:
        timestamp = (
            f"2026-03-0{self.randint(1, 4)} {self.choice(('00:00:00', '23:59:59'))}"
        )
        status = self.choice(("completed", "pending", "cancelled"))
        price = self.choice((5.0, 19.99))
        return {
            "order_id": self.key("O", 400),
            "customer_id": self.key("C", 20),
            "product_id": self.key("P", 45),
            "order_date": self.mostly(timestamp, *_INVALID_TIMESTAMPS),
            "quantity": self.mostly(self.randint(1, 3), None, 0, -1),
            "unit_price": self.mostly(price, None, 0.0, -2.5, math.nan, math.inf),
            "order_status": self.mostly(
                status, *_BLANKS, " PENDING ", 'né "x"\\', "pending\xa0"
            ),
        }

    def product(self) -> dict:
        name = self.choice((f"Lamp {self.randrange(90)}", "Kettle"))
        return {
            "product_id": self.key("P", 40),
            "product_name": self.mostly(name, *_BLANKS, " kettle", "UNKNOWN"),
            "category": self.mostly(
                self.choice(("Home", "Café")), *_BLANKS, "home ", "\t"
            ),
            "brand": self.mostly(f"Brand {self.randrange(3)}", *_BLANKS),
        }

    def lineage(self, load_dates) -> dict:
        return {
            "source_file_name": self.choice(_FILE_NAMES),
            "ingestion_timestamp": datetime(
                2026, 3, 9, self.randrange(3), 59, 59, 999_999, UTC
            ),
            "load_date": self.choice(load_dates),
            "pipeline_run_id": self.choice(_RUN_IDS),
        }

    def curated(self) -> dict:
        order_date = date(2025, 11, 20) + timedelta(
            self.choice((0, 1, 7, 42, 48, 49, 56, 62, 63, 70))
        )
        midnight = datetime(
            order_date.year, order_date.month, order_date.day, tzinfo=UTC
        )
        quantity = self.mostly(self.randint(1, 3), 0, -1)
        price = self.mostly(
            self.choice((5.0, 19.99)), 0.0, 0.25, 1999.0, 7.5, 7.5, 7.5, math.nan
        )
        unknown_product = dict.fromkeys(
            ("product_name", "category", "brand"), "UNKNOWN"
        )
        row = self.order() | self.mostly(self.product(), unknown_product)
        row |= {
            "order_timestamp": midnight + timedelta(minutes=10 * self.randrange(144)),
            "order_date": order_date,
            "quantity": quantity,
            "unit_price": price,
            "order_amount": quantity * price,
            "load_date": self.mostly(
                str(order_date + timedelta(self.choice((0, -1, 7)))), "late"
            ),
        }
        return row | {
            self.mostly("", *row): None,
            "pipeline_run_id": self.choice(_RUN_IDS),
        }

    def checkout(self) -> dict:
        address = self.mostly({"town": "Town", "region": None}, None)
        line_items = [self.mostly(self.order(), None) for _ in range(self.randrange(4))]
        return self.order() | {
            "customer": self.mostly(
                {"id": self.key("C", 20), "address": address}, None
            ),
            "basket": self.mostly(line_items, None, line_items * 2),
            "coupons": self.choice((None, [], ["A", None])),
            "load_date": self.choice(_ORDER_LOAD_DATES),
        }

    def order_line(self) -> dict:
        record = self.order() | {
            "customer_id": self.mostly(self.key("C", 20), 12, True, {"id": [1]}),
            "quantity": self.mostly(2, *_EDGE_CASE_QUANTITIES),
            "unit_price": self.mostly(
                19.99, None, 7, "4.50", "12,50", "NaN", "1e2", "", False, {}
            ),
        }
        # Avoid half-cent totals, whose rounding depends on floating-point summation order.
        if record["quantity"] in (0.5, 2.5) and record["unit_price"] == 19.99:
            record["unit_price"] = 19.98
        return record

    def lines(self, feed: str, record_factory, count: int) -> list[dict]:
        extra_fields = {
            "note": None,
            "tags": self.choice(([], ["a", 1])),
            "ship": self.choice(({}, {"to": {"town": "Town"}, "days": 1})),
            "rate": self.choice((0, 0.5)),
            "mixed.key": self.choice((1, "one", {"n": 1})),
            "Quantity": True,
            "load_date": 3,
            "hollow": {},
        }
        rows = []
        for line_no in range(1, count + 1):
            fields = record_factory() | dict(
                self.sample(sorted(extra_fields.items()), 2)
            )
            fields.pop(self.mostly("", *fields), None)
            path = f"raw/{feed}/{self.choice(_FOLDERS)}/{self.choice(_FILE_NAMES)}"
            text = self.mostly(
                json.dumps(fields, separators=(",", ":")), *_MALFORMED_LINES
            )
            rows.append({"file_path": path, "line_no": line_no, "line_text": text})
        return rows

    def with_copies(self, record_factory, count: int) -> list[dict]:
        rows = [record_factory() for _ in range(count)]
        return rows + rows[: count // 5] + rows[:1] * 30


def write_edge_case_tables(folder: Path, size: int = 100, seed: int = 7) -> str:
    """Write all six tables with row counts scaled by ``size``. A size of 0 writes empty tables."""
    gen = _EdgeCaseGenerator(seed)
    tables = {
        "raw_order_lines": (
            schemas.LINE_ARCHIVE,
            gen.lines("orders", gen.order_line, 8 * size),
        ),
        "raw_product_lines": (
            schemas.LINE_ARCHIVE,
            gen.lines("products", gen.product, size),
        ),
        "bronze_orders": (
            schemas.BRONZE_ORDERS,
            gen.with_copies(
                lambda: gen.order() | gen.lineage(_ORDER_LOAD_DATES), 10 * size
            ),
        ),
        "bronze_products": (
            schemas.BRONZE_PRODUCTS,
            gen.with_copies(
                lambda: gen.product() | gen.lineage(_PRODUCT_LOAD_DATES), size
            ),
        ),
        "curated_orders": (
            schemas.CURATED_ORDERS,
            gen.with_copies(gen.curated, 6 * size),
        ),
        "nested_orders": (
            NESTED_ORDERS_SCHEMA,
            gen.with_copies(gen.checkout, 2 * size),
        ),
    }
    for name, (schema, rows) in tables.items():
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
