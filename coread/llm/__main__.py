"""Command-line interface for the corpus operators: ``python -m coread.llm NAME TABLES OUTPUT``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from coread.llm import queries
from coread.registry import get_module_queries
from coread.session import session_builder


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="coread.llm", description=queries.__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, query in get_module_queries(queries).items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(query).splitlines()[0].replace("``", "")
        )
        subparser.add_argument("data_dir", help="folder of the raw tables")
        subparser.add_argument("output", help="new Parquet folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = session_builder(f"coread {args.name}").getOrCreate()
    args.query(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
