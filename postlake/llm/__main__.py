"""Apply an operator to a whole dataset: ``python -m postlake.llm NAME DATA_DIR OUTPUT``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from postlake.llm import queries
from postlake.queries import discover_queries


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query and write its result as Parquet. Master and memory come from Spark's config."""
    queries_by_name = discover_queries([queries])
    parser = argparse.ArgumentParser(
        "postlake.llm", description="Prepare training data."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="name")
    for name, query in queries_by_name.items():
        summary = query.__doc__.splitlines()[0]
        command = subparsers.add_parser(
            name, help=summary.replace("%", "%%"), description=summary
        )
        command.add_argument(
            "data_dir", help="the folder of documents.parquet and the others"
        )
        command.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"postlake {args.name}").getOrCreate()
    queries_by_name[args.name](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
