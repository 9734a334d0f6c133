"""Command-line interface. Run ``shoptrail <command> --help`` for usage."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from shoptrail.catalog import QUERIES
from shoptrail.cli import batch, stream
from shoptrail.params import InvalidParameters
from shoptrail.session import build_session
from shoptrail.sources.schemas import SchemaMismatch


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shoptrail", description="Clickstream and ad-click analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.")
    batch.add_commands(subparsers)
    stream.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:28} {query.__doc__}")
        return 0

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shoptrail").setLevel(logging.INFO)
    uses_catalog = any(getattr(args, option, None) for option in ("database", "target"))
    spark = build_session(f"shoptrail {args.command}", hive=uses_catalog)
    try:
        result_df = args.run(spark, args)
        if result_df is not None and args.show:
            result_df.show(args.show, truncate=80)
    except (InvalidParameters, SchemaMismatch, AnalysisException) as error:
        print(f"shoptrail {args.command}: {error}", file=sys.stderr)
        return 2
    return 0
