"""Run a ready-made corpus query and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from plumecast.llm import queries
from plumecast.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="plumecast.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=inspect.getdoc(query).splitlines()[0]
            )
            subparser.add_argument(
                "--data", required=True, help="folder of the corpus tables"
            )
            subparser.add_argument(
                "--output", required=True, help="new folder for the result"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result = args.query(spark or build_session(f"plumecast {args.name}"), args.data)
    result.write.parquet(args.output)


if __name__ == "__main__":
    main()
