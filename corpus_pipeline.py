"""Build a training mix from raw documents: filter by quality, deduplicate, decontaminate, mask secrets and mix.

Each stage takes a Spark session, the previous stage's output and the data directory. Its result is materialized as
Parquet, so losing an executor only recomputes part of one stage. All stages handle null columns, duplicate rows and
empty tables, and all but the last preserve their input columns, including any extra ones.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse
from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.llm import decontamination, mixing, near_duplicates, quality, secret_scan
from claimtide.llm.queries import train_quality_model, read_table, plan_weighted_mix
from claimtide.runtime.scratch import materialize, materialized
from claimtide.runtime.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no text or whose text is mostly in low-quality lines.

    The model is trained on the labelled documents in ``sf_dir``, so ``docs`` may contain new, unlabelled documents.
    """
    training_df, labels_df = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return quality.filter_by_quality(docs, train_quality_model(training_df, labels_df))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document, the one with the lowest ID, per cluster of identical texts, near duplicates and duplicate rows."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote a benchmark item. Documents with null or empty text are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets without dropping any rows. Null texts and texts without secrets are unchanged."""
    return _apply_text_operator(
        docs, secret_scan.mask_secrets, secret_scan.build_identifier_dictionary(docs)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its weight and shuffle into shards, dropping duplicate rows and texts with no words."""
    return _apply_text_operator(docs, mixing.mixed_documents, plan_weighted_mix(docs))


STAGES = [
    ("quality", keep_good_documents),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the ``documents`` table: one row per document occurrence, with shard and position."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with ExitStack() as stack:
        for stage in upstream_stages:
            # Delete a stage's input once its output is written, so at most two copies of the corpus are stored.
            with stack.pop_all():
                docs = stack.enter_context(materialized(stage(spark, docs, sf_dir)))
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Write the training mix of a data folder to a new folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="holds documents.parquet, labels.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir")
    args = parser.parse_args()
    mix_df = run(build_session("corpus pipeline"), args.data_dir)
    mix_df.sortWithinPartitions("shard", "position").write.parquet(args.output_dir)


def _apply_text_operator(
    docs: DataFrame, operator: Callable[..., DataFrame], *args
) -> DataFrame:
    """Apply an operator and adjust ``n_chars``, if present, by the change in text length."""
    if "n_chars" not in docs.columns:
        return operator(docs, *args)
    n_chars = F.col("n_chars")
    length = F.coalesce(F.length("text"), F.lit(0))
    return operator(docs.withColumn("n_chars", n_chars - length), *args).withColumn(
        "n_chars", n_chars + length
    )


if __name__ == "__main__":
    main()
