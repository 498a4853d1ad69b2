"""Build sales tables from raw order and product files."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from ordermill.jobs.compaction import DEFAULT_FILE_BYTES, compact
from ordermill.jobs.end_to_end import rebuild_lake, refresh_lake, retract_runs
from ordermill.jobs.erasure import erase_customers
from ordermill.jobs.gold import backfill, build_gold
from ordermill.jobs.ingest import ingest_feeds
from ordermill.jobs.repairs import replay_date_rejects
from ordermill.jobs.silver import WRITE_MODES, build_silver
from ordermill.jobs.star import Star, publish_loads
from ordermill.plans.lineage import LOAD_DATE_MODES, load_date_sort_key
from ordermill.plans.orders import STANDARD_RULES, STRICT_RULES
from ordermill.queries.catalogue import QUERIES
from ordermill.schemas import FEEDS, INT, LONG
from ordermill.session import build_session
from ordermill.sources.bronze import read_bronze
from ordermill.sources.catalog import query_gold, register_gold
from ordermill.sources.lake import Lake


def _ingest(args: Namespace) -> None:
    """Append the raw files of both feeds to bronze, with lineage columns."""
    paths = (
        args.orders_source,
        args.products_source,
        args.bronze_orders,
        args.bronze_products,
    )
    load_date_args = args.load_date_mode, args.load_date
    options = {"only_new": args.only_new, "infer": args.infer}
    ingest_feeds(build_session(), *paths, args.run_id, *load_date_args, **options)


def _silver(args: Namespace) -> None:
    """Split bronze orders into the curated and rejected tables."""
    paths = args.bronze_orders, args.bronze_products, args.curated, args.rejected
    build_silver(build_session(), *paths, args.run_id, mode=args.mode, rules=args.rules)


def _gold(args: Namespace) -> None:
    """Publish daily sales by product and by category from curated orders."""
    paths = args.curated, args.product_sales, args.category_sales
    build_gold(build_session(), *paths, args.run_id, count_type=args.count_type)


def _refresh(args: Namespace) -> None:
    """Ingest a lake's new files, then update silver and gold incrementally."""
    options = {"rules": args.rules, "count_type": args.count_type, "infer": args.infer}
    refresh_lake(build_session(), args.root, args.run_id, **options)


def _rebuild(args: Namespace) -> None:
    """Ingest a lake's new files, then fully rebuild silver and gold."""
    options = {"rules": args.rules, "count_type": args.count_type, "infer": args.infer}
    rebuild_lake(build_session(), args.root, args.run_id, **options)


def _backfill(args: Namespace) -> None:
    """Rebuild a lake's gold tables for a range of order dates."""
    lake = Lake(build_session(), args.root, args.count_type)
    backfill(lake.silver.curated, lake.gold, args.first_date, args.last_date)


def _withdraw(args: Namespace) -> None:
    """Permanently retract the rows of faulty ingest runs from a lake's silver and gold."""
    lake = Lake(build_session(), args.root, args.count_type)
    retract_runs(lake, args.ingest_runs, args.run_id, rules=args.rules)


def _replay(args: Namespace) -> None:
    """Reprocess a lake's orders that were rejected only for their date format."""
    lake = Lake(build_session(), args.root, args.count_type)
    products = read_bronze(
        lake.spark, lake.path("bronze", "products"), FEEDS["products"]
    )
    replay_date_rejects(lake.silver, products, args.run_id, gold=lake.gold)


def _erase(args: Namespace) -> None:
    """Erase customer ids from a lake's bronze, curated and rejected orders."""
    lake = Lake(build_session(), args.root)
    erase_customers(
        lake.spark.read.parquet(args.customers), lake.bronze("orders"), lake.silver
    )


def _star(args: Namespace) -> None:
    """Publish a lake's curated loads as facts and dimensions in gold/star."""
    lake = Lake(build_session(), args.root)
    loads = lake.silver.curated.read().where(load_date_sort_key() >= args.first_load)
    publish_loads(loads, Star.at(lake.spark, lake.path("gold", "star")))


def _compact(args: Namespace) -> None:
    """Compact the small files in a lake's bronze tables."""
    lake = Lake(build_session(), args.root)
    for feed in FEEDS:
        compact(lake.bronze(feed), args.file_bytes)


def _register(args: Namespace) -> None:
    """Register a lake's gold tables and their partitions in the catalog."""
    register_gold(Lake(build_session(), args.root, args.count_type).gold, args.database)


def _sql(args: Namespace) -> None:
    """Run SQL over a lake's daily_product_sales and category_sales."""
    gold = Lake(build_session(), args.root, args.count_type).gold
    _write_or_show(query_gold(gold, args.statement), args.output)


def _query(args: Namespace) -> None:
    """Run a predefined query on a directory of exported tables."""
    _write_or_show(QUERIES[args.name].run(build_session(), args.folder), args.output)


def _list(_args: Namespace) -> None:
    """List the predefined queries."""
    for name, query in QUERIES.items():
        print(f"{name:28}{query.run.__doc__.splitlines()[0]}")


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)


# Maps each command handler to its arguments. The handler's docstring is used as its help text.
_COMMANDS: dict[Callable[[Namespace], None], str] = {
    _ingest: """--orders-source --products-source --bronze-orders --bronze-products --run-id
        --load-date-mode --load-date --only-new --infer""",
    _silver: "--bronze-orders --bronze-products --curated --rejected --run-id --mode --strict",
    _gold: "--curated --product-sales --category-sales --run-id --wide-counts",
    _refresh: "root --run-id --strict --wide-counts --infer",
    _rebuild: "root --run-id --strict --wide-counts --infer",
    _backfill: "root first_date last_date --wide-counts",
    _withdraw: "root ingest_runs --run-id --strict --wide-counts",
    _replay: "root --run-id --wide-counts",
    _erase: "root customers",
    _star: "root --first-load",
    _compact: "root --file-bytes",
    _register: "root database --wide-counts",
    _sql: "root statement --output --wide-counts",
    _query: "name folder --output",
    _list: "",
}


def _folder(contents: str) -> dict:
    return dict(required=True, metavar="FOLDER", help=f"the folder of {contents}")


def _choice_argument(choices: tuple[str, ...], help_text: str) -> dict:
    return dict(
        choices=choices, default=choices[0], help=f"{help_text} (default: {choices[0]})"
    )


def _flag_argument(dest: str, default: object, const: object, help_text: str) -> dict:
    return dict(
        action="store_const", dest=dest, default=default, const=const, help=help_text
    )


_ARGUMENTS = {
    "--orders-source": _folder("the delivered order files"),
    "--products-source": _folder("the delivered product files"),
    "--bronze-orders": _folder("bronze orders"),
    "--bronze-products": _folder("bronze products"),
    "--curated": _folder("curated orders"),
    "--rejected": _folder("rejected orders"),
    "--product-sales": _folder("daily product sales"),
    "--category-sales": _folder("daily category sales"),
    "--run-id": dict(
        required=True, help="a label for this run, stored on the rows it writes"
    ),
    "--load-date-mode": _choice_argument(
        LOAD_DATE_MODES, "where each row's load date comes from"
    ),
    "--load-date": dict(help="the load date in mode STATIC"),
    "--only-new": dict(
        action="store_true", help="skip the files that bronze already holds"
    ),
    "--infer": dict(
        action="store_true", help="keep undeclared fields, and infer the types"
    ),
    "--first-load": dict(
        default="", help="the first load date to publish (default: all loads)"
    ),
    "--mode": _choice_argument(
        tuple(WRITE_MODES), "rebuild both tables whole, or add to them"
    ),
    "--strict": _flag_argument(
        "rules", STANDARD_RULES, STRICT_RULES, "apply the strict order rules"
    ),
    "--wide-counts": _flag_argument(
        "count_type", INT, LONG, "gold counts have 64 bits, not 32"
    ),
    "--file-bytes": dict(
        type=int, default=DEFAULT_FILE_BYTES, help="the file size to aim for"
    ),
    "--output": dict(
        help="a new folder for the whole result; without it, a preview is printed"
    ),
    "root": dict(help="the folder that holds raw, bronze, silver and gold"),
    "first_date": dict(
        type=date.fromisoformat, help="the first order date, as yyyy-MM-dd"
    ),
    "last_date": dict(
        type=date.fromisoformat, help="the last order date, which is included"
    ),
    "ingest_runs": dict(nargs="+", help="the ids of the ingest runs to withdraw"),
    "customers": dict(help="a Parquet table with the column customer_id"),
    "database": dict(help="an existing database of the session's catalog"),
    "statement": dict(help="a Spark SQL query"),
    "name": dict(
        choices=tuple(QUERIES), metavar="name", help="a name that 'list' shows"
    ),
    "folder": dict(help="the folder that holds <table>.parquet"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = ArgumentParser(prog="ordermill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arguments in _COMMANDS.items():
        name = handler.__name__.removeprefix("_")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)
    args.run(args)
