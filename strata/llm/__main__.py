"""Apply one corpus operator to stored tables, and write its result as Parquet."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from strata.llm import queries
from strata.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m strata.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(name, help=inspect.getdoc(query))
            subparser.add_argument(
                "data_dir", help="folder with documents, pages and embeddings"
            )
            subparser.add_argument("output", help="a new folder for the result")
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
