"""Shared CLI options, and helpers that create sources and sinks from them."""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Collection
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shoptrail.sinks.key_value import KeyValueSink, TableSink, create_redis_sink
from shoptrail.sinks.results import JdbcResults, ResultStore, WarehouseResults
from shoptrail.sinks.warehouse import Warehouse
from shoptrail.sources.tables import read_database_table, read_table

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def add_command(
    subparsers, name: str, handler: Command, *option_groups, doc: str | None = None
) -> ArgumentParser:
    """Register a subcommand, using the first line of ``doc`` or of the handler's docstring as its help text."""
    summary = (doc or handler.__doc__).splitlines()[0].replace("``", "")
    parser = subparsers.add_parser(
        name, help=summary.replace("%", "%%"), description=summary
    )
    parser.set_defaults(run=handler)
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="print N rows of the result (default 20)",
    )
    for add_options in option_groups:
        add_options(parser)
    return parser


def source_options(parser: ArgumentParser, required: bool = True) -> None:
    group = parser.add_mutually_exclusive_group(required=required)
    group.add_argument(
        "--input",
        metavar="FOLDER",
        help="read the input tables from <table>.parquet in this folder",
    )
    group.add_argument(
        "--database", help="read the input tables from this warehouse database"
    )


def read_input_table(
    spark: SparkSession,
    args: Namespace,
    table: str,
    required_cols: Collection[str] | None = None,
) -> DataFrame:
    if args.database:
        return read_database_table(spark, args.database, table, required_cols)
    return read_table(spark, args.input, table)


def target_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--target",
        required=True,
        metavar="DATABASE",
        help="write to this warehouse database",
    )


def store_options(parser: ArgumentParser, required: bool = True) -> None:
    group = parser.add_mutually_exclusive_group(required=required)
    group.add_argument("--redis-url", help="the key-value store is this Redis server")
    group.add_argument(
        "--store",
        "--output",
        metavar="FOLDER",
        help="the key-value store is kept in this folder",
    )


def create_key_value_sink(
    spark: SparkSession, args: Namespace, writer: str
) -> KeyValueSink | None:
    if args.redis_url:
        return create_redis_sink(args.redis_url)
    return TableSink(spark, args.store, writer) if args.store else None


def add_result_options(parser: ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument(
        "--target",
        metavar="DATABASE",
        help="keep the result tables in this warehouse database",
    )
    group.add_argument(
        "--jdbc-url", help="keep the result tables in this JDBC database"
    )
    parser.add_argument(
        "--jdbc-properties",
        type=Path,
        metavar="FILE",
        help="JSON file with the user and password",
    )
    parser.add_argument(
        "--jdbc-columns",
        type=json.loads,
        metavar="JSON",
        help='for other layouts: {"table": {"its column": "ours"}}',
    )


def create_result_store(spark: SparkSession, args: Namespace) -> ResultStore:
    if args.target:
        return WarehouseResults(Warehouse(spark, args.target))
    properties = (
        json.loads(args.jdbc_properties.read_text("utf-8"))
        if args.jdbc_properties
        else {}
    )
    return JdbcResults(spark, args.jdbc_url, properties, columns=args.jdbc_columns)
