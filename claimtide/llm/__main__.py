"""Entry point for ``python -m claimtide.llm QUERY DATA_DIR OUTPUT_DIR`` and ``spark-submit``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from claimtide.llm import queries
from claimtide.runtime.session import build_session

QUERIES = (
    queries.quality_scores,
    queries.toxicity_scores,
    queries.language_predictions,
    queries.language_model_scores,
    queries.near_duplicate_components,
    queries.repeated_passages,
    queries.benchmark_leaks,
    queries.secret_findings,
    queries.source_mix,
    queries.embedding_neighbours,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a corpus operator on a data directory and write the result as Parquet to a new directory."""
    parser = argparse.ArgumentParser(prog="claimtide.llm", description=main.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__,
            help=query.__doc__.splitlines()[0],
            description=query.__doc__,
        )
        subparser.add_argument(
            "data_dir", help="holds the tables, each as NAME.parquet"
        )
        subparser.add_argument("output_dir", help="must not exist yet")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = spark or build_session(f"claimtide {args.query.__name__}")
    args.query(spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
