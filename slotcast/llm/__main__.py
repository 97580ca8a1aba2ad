"""Run a corpus query from the command line."""

import argparse
import inspect
from collections.abc import Sequence

from slotcast.cli import discover_queries, run_query
from slotcast.llm import queries

QUERIES = discover_queries(queries)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m slotcast.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}: {inspect.getdoc(query)}" for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder with the tables documents, pages, labels and benchmark",
    )
    parser.add_argument("--output", required=True, help="folder to write to")
    args = parser.parse_args(argv)
    run_query(QUERIES[args.name], args.data, args.output)


if __name__ == "__main__":
    main()
