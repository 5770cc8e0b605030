"""Corpus operators with production settings, exposed as functions of a Spark session and a data directory.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``embeddings``, each as ``<name>.parquet``.
Operators that train a model exclude a holdout set and flag those rows in the output so accuracy can be evaluated.
"""

from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.llm import (
    decontamination,
    language_id,
    language_model,
    mixing,
    near_duplicates,
    neighbours,
    passages,
    quality,
    secret_scan,
    toxicity,
)
from claimtide.llm.crf import ChainCrf

# False negatives cost more than false positives, so the threshold is below 0.5.
TOXICITY_THRESHOLD = 0.3

# Weights assigned to sources round-robin, mix size relative to the corpus, and maximum uses per document.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MIX_EPOCHS = 2

# Retrieve NUM_NEIGHBOURS neighbours for each vector whose id is a multiple of QUERY_STRIDE.
QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_quality_model(docs: DataFrame, labels: DataFrame) -> ChainCrf:
    """Train the line quality CRF on the ``quality`` column of a two-thirds split of ``labels``."""
    train_labels = labels.filter(~_is_quality_holdout())
    return quality.fit_quality(
        docs, train_labels.select("doc_id", F.col("quality").alias("label"))
    )


def plan_weighted_mix(docs: DataFrame) -> mixing.MixPlan:
    """Build the source mix plan with production settings."""
    return mixing.plan_mix(
        docs,
        lambda sources: list(islice(cycle(SOURCE_WEIGHTS), len(sources))),
        budget=MIX_BUDGET,
        max_epochs=MIX_EPOCHS,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on three quarters of the labels."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = _in_fold(2, of=4)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~is_holdout)
        .select("doc_id", F.col("toxic").alias("label"))
    )
    scored = toxicity.with_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return scored.select(
        "doc_id",
        is_holdout.alias("held_out"),
        *_prediction_columns(F.col("toxicity.score"), TOXICITY_THRESHOLD),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the production mix, with its source's size and target."""
    usage = plan_weighted_mix(read_table(spark, data_dir, "documents")).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "uses")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items, and best match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    max_similarity = F.array_max("leaks.similarity")
    best_match = F.get(
        F.filter("leaks", lambda leak: leak["similarity"] == max_similarity), 0
    )
    return decontamination.with_leaks(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").alias("n_items"),
        F.coalesce(max_similarity, F.lit(0.0)).alias("similarity"),
        *(
            best_match[name].alias(name)
            for name in ("item_id", "start_word", "end_word")
        ),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), NUM_NEIGHBOURS
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ words that occur in an earlier document, and return them with the deduplicated text."""
    deduplicated = passages.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    )
    num_passages = F.size("passages")
    return deduplicated.select(
        "doc_id",
        (num_passages > 0).alias("has_repeat"),
        num_passages.alias("n_passages"),
        "removed_words",
        "passages",
        "text",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the documents."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = _in_fold(2, of=4)
    predictions = language_id.with_language(
        docs, language_id.fit_languages(docs.filter(~is_holdout))
    )
    return predictions.select(
        "doc_id",
        is_holdout.alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its connected component of near-duplicates."""
    groups = near_duplicates.near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of secrets in each document without exposing their values.

    ``spans`` lists all findings as ``kind:start:end``. ``base_sha256`` is the digest of that list for the fixed
    patterns only. It doesn't depend on the rest of the corpus, so it can be compared across scans.
    """
    docs = read_table(spark, data_dir, "documents")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    def count_by_kind(kind: str) -> Column:
        return F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    return secret_scan.with_secrets(
        docs, secret_scan.build_identifier_dictionary(docs)
    ).select(
        "doc_id",
        *map(count_by_kind, secret_scan.PATTERN_KINDS),
        F.sha2(format_spans(filter_by_kind(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        count_by_kind("novel"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the word-count and recurrent models, trained on an 80% split."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = _in_fold(1, of=5)
    model = language_model.fit_language_model(docs.filter(~is_holdout))
    return language_model.score_documents(docs, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score (expected fraction of text in good lines) and its number of bad lines."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality.with_quality(
        docs, train_quality_model(docs, read_table(spark, data_dir, "labels"))
    )
    return scored.select(
        "doc_id",
        _is_quality_holdout().alias("held_out"),
        *_prediction_columns(F.col("quality.score"), quality.THRESHOLD),
        F.size("quality.line_scores").alias("n_lines"),
        F.size(
            F.filter("quality.line_scores", lambda score: score < quality.THRESHOLD)
        ).alias("n_bad_lines"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership using the CRC32 of ``doc_id``, so other tools can reproduce the split."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % of == fold, F.lit(False)
    )


def _is_quality_holdout() -> Column:
    return _in_fold(1, of=3)


def _prediction_columns(score: Column, threshold: float) -> list[Column]:
    return [score.alias("score"), (score >= threshold).cast("int").alias("predicted")]
