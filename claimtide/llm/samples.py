"""Deterministic, size-bounded sampling for training a classifier or an index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtide.llm.batches import sanitize_text
from claimtide.runtime.scratch import materialize


def is_bottom_k_candidate(hash_col: Column, limit: int, row_count: Column) -> Column:
    """Test whether a 64-bit hash may be in the bottom ``limit`` of ``row_count``, with a margin of 10 sigma or more."""
    return (hash_col / 2.0**64 + 0.5) * row_count <= 2 * limit + 100


def sample_bottom_k(df: DataFrame, hash_col: Column, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the smallest ``hash_col``, a 64-bit hash.

    Unlikely candidates are filtered out within each partition, so the final sort receives about twice the limit
    regardless of the number of partitions.
    """
    return (
        df.filter(is_bottom_k_candidate(hash_col, limit, F.lit(df.count())))
        .orderBy(hash_col)
        .limit(limit)
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, per_class: int
) -> DataFrame:
    """Sample up to ``per_class`` documents per class and materialize their distinct ``text`` and ``label`` pairs.

    ``labels`` has ``doc_id`` and ``label``; rows with a null id or a label other than 0 or 1 are ignored. The sampled
    ids are broadcast to avoid shuffling the corpus. ``weight`` is the number of labelled documents a row represents.
    """
    distinct_labels = (
        labels.filter(F.col("doc_id").isNotNull())
        .select("doc_id", F.col("label").cast("int"))
        .distinct()
    )

    def sample_class(label: int) -> DataFrame:
        class_labels = distinct_labels.filter(F.col("label") == label)
        weight = max(1.0, class_labels.count() / per_class)
        return sample_bottom_k(
            class_labels, F.xxhash64("doc_id"), per_class
        ).withColumn("weight", F.lit(weight))

    texts = docs.select("doc_id", "text").join(
        F.broadcast(sample_class(0).union(sample_class(1))), "doc_id"
    )
    return materialize(
        texts.select(sanitize_text().alias("text"), "label", "weight").distinct()
    )
