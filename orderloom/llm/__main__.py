"""Run a built-in corpus query on a data directory and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from orderloom.directory import get_package_queries
from orderloom.scratch import OUTPUT_SETTING
from orderloom.session import build_session, size_shuffles


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected query."""
    queries = get_package_queries("llm")
    parser = argparse.ArgumentParser(
        prog="python -m orderloom.llm", description=__doc__
    )
    parser.add_argument("name", choices=list(queries))
    parser.add_argument(
        "--data", required=True, help="the folder with the corpus tables"
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    parser.add_argument(
        "--keep", help="a folder for the archives that the query writes"
    )
    args = parser.parse_args(argv)

    spark = build_session(args.name)
    size_shuffles(spark, args.data)
    if args.keep:
        spark.conf.set(OUTPUT_SETTING, args.keep)
    queries[args.name](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
