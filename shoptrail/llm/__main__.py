"""Run a corpus query: ``python -m shoptrail.llm QUERY --input FOLDER --output FOLDER``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from shoptrail.llm.queries import QUERIES
from shoptrail.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        "python -m shoptrail.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "--input",
            required=True,
            metavar="FOLDER",
            help="the folder of <table>.parquet inputs",
        )
        subparser.add_argument(
            "--output",
            required=True,
            metavar="FOLDER",
            help="write the result to this new folder",
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(
        build_session(f"shoptrail {args.query.__name__}"), args.input
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
