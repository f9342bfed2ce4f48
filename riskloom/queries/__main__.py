"""``python -m riskloom.queries`` lists the built-in queries; with ``NAME FOLDER`` it runs one locally."""

import argparse
import os

from riskloom.queries.catalog import all_queries
from riskloom.session import create_local_session


def main() -> None:
    """List the queries, or show the first rows of one."""
    queries = all_queries()
    parser = argparse.ArgumentParser(
        prog="python -m riskloom.queries", description=main.__doc__
    )
    parser.add_argument("name", nargs="?", choices=queries, metavar="NAME")
    parser.add_argument(
        "folder", nargs="?", default=".", help="the folder of the input tables"
    )
    args = parser.parse_args()
    if args.name:
        queries[args.name](create_local_session(os.cpu_count()), args.folder).show(
            truncate=40
        )
    else:
        print("\n".join(f"{name}: {query.__doc__}" for name, query in queries.items()))


if __name__ == "__main__":
    main()
