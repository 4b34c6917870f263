"""Command-line entry point: `python -m orderloom.llm <query> <input_dir> <output_dir>`."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from orderloom.llm import queries
from orderloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected function from `queries` and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="orderloom.llm", description="Prepare a text corpus on Spark."
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "input_dir", help="the folder of the corpus's tables"
            )
            subparser.add_argument("output_dir", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(f"orderloom {args.query}")
    getattr(queries, args.query)(spark, args.input_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
