"""Run a named corpus query: ``python -m tallyhouse.llm near_duplicates /data/in --output /data/out``."""

import argparse
import inspect
from collections.abc import Sequence

from tallyhouse.catalog import get_module_queries
from tallyhouse.llm import queries
from tallyhouse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query and show its first rows, or write the full result as Parquet."""
    queries_by_name = get_module_queries(queries)
    parser = argparse.ArgumentParser(prog="python -m tallyhouse.llm")
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="QUERY")
    for name, query in queries_by_name.items():
        subparser = subparsers.add_parser(name, help=inspect.getdoc(query))
        subparser.add_argument("source", help="folder of <table>.parquet")
        subparser.add_argument("--output", help="new folder for the rows as Parquet")
    args = parser.parse_args(argv)
    result_df = queries_by_name[args.name](build_session(), args.source)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
