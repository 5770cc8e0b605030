"""Cluster providers into peer groups by procedure mix using k-means."""

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimtide import schemas
from claimtide.functions.money import safe_divide, mean_amount
from claimtide.operators.joins import lookup_join
from claimtide.operators.ordering import with_running_totals
from claimtide.runtime.parallel import run_concurrently
from claimtide.runtime.scratch import materialize

NUM_CLUSTERS = 8
MIN_CLAIMS = 20
OUTLIER_DEVIATIONS = 3

# Peers' mean billed amounts are treated as equal if their standard deviation is below one cent.
_MIN_VARIANCE = 0.01**2
_MILLION = 10**6

_VALUES_PER_TASK = 5_000_000
_SEEDS = (1, 2, 3)


def cluster_providers(
    silver: DataFrame,
    catalog: DataFrame,
    num_clusters: int = NUM_CLUSTERS,
    min_claims: int = MIN_CLAIMS,
) -> DataFrame:
    """Return the ``cluster_no`` and centroid ``distance`` of each provider with at least ``min_claims`` catalog claims.

    Clusters are numbered in order of their smallest provider ID.
    """
    mixes = materialize(compute_procedure_mixes(silver, catalog, min_claims))
    num_providers, num_values = mixes.agg(F.count("*"), F.sum(F.size("mix"))).first()
    if num_providers == 0:
        return mixes.select(
            "provider_id",
            "claims_count",
            F.lit(0).alias("cluster_no"),
            F.lit(0.0).alias("distance"),
        )

    # k-means samples its initial centroids per partition, so partition and sort the data deterministically.
    vectors = mixes.withColumn(
        "features", _to_sparse_vector(F.col("mix"), catalog.count())
    )
    num_partitions = math.ceil(num_values / _VALUES_PER_TASK)
    training = (
        vectors.repartition(num_partitions, "provider_id")
        .sortWithinPartitions("provider_id")
        .persist()
    )
    try:
        fit_jobs = [
            partial(KMeans(k=num_clusters, seed=seed, solver="row").fit, training)
            for seed in _SEEDS
        ]
        models = run_concurrently(silver.sparkSession, *fit_jobs)
    finally:
        training.unpersist()
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost / num_providers, 9)
    )
    return _with_centroid_distance(
        materialize(best_model.transform(vectors).drop("features"))
    )


def find_peer_outliers(
    silver: DataFrame, assignments: DataFrame, z_threshold: float = OUTLIER_DEVIATIONS
) -> DataFrame:
    """Compute the z-score of each provider's mean billed amount within its peer group and flag high outliers.

    The spike rule compares a provider with its own history, so it misses one that has always overbilled. The peer
    mean and standard deviation are leave-one-out, so an outlier can't mask itself by inflating them. ``z_score`` is
    null unless at least two peers have different means.
    """
    means = silver.groupBy("provider_id").agg(
        mean_amount(F.sum("billed_amount"), F.count("billed_amount")).alias(
            "mean_billed"
        )
    )
    mean = F.col("mean_billed")
    providers = materialize(
        assignments.join(means, "provider_id").dropna(subset=["mean_billed"])
    )
    # Sum in fixed-point millionths so that subtracting a provider's contribution is exact even if it dominates the sum.
    micros = (mean * _MILLION).cast("decimal(14,0)")
    cluster_stats = providers.groupBy("cluster_no").agg(
        F.count("*").alias("members"),
        F.sum(micros).alias("total"),
        F.sum(micros * micros).alias("squares"),
    )
    num_peers = F.col("members") - 1
    total = F.col("total") - micros
    sum_squares = F.col("squares") - micros * micros
    peer_mean = safe_divide(total, num_peers) / _MILLION
    variance = _variance(num_peers, total, sum_squares) / _MILLION**2
    z_score = F.when(variance > _MIN_VARIANCE, (mean - peer_mean) / F.sqrt(variance))
    # Safe to broadcast: one row per cluster.
    return providers.join(F.broadcast(cluster_stats), "cluster_no").select(
        "provider_id",
        "cluster_no",
        mean,
        peer_mean.alias("peer_mean_billed"),
        z_score.alias("z_score"),
        F.coalesce(z_score > z_threshold, F.lit(False)).alias("is_outlier"),
    )


def compute_procedure_mixes(
    silver: DataFrame, catalog: DataFrame, min_claims: int = MIN_CLAIMS
) -> DataFrame:
    """Return each provider's ``claims_count`` for catalog codes and its ``mix``: the ``share`` of each ``code_no``."""
    codes = catalog.select("procedure_code", F.lit(0).alias("catalog"))
    indexed_codes = with_running_totals(
        codes, ["catalog"], ["procedure_code"], {"place": F.lit(1)}
    )
    code_counts = lookup_join(
        silver.groupBy("provider_id", "procedure_code").count(),
        indexed_codes,
        "procedure_code",
    )
    providers = code_counts.groupBy("provider_id").agg(
        F.sum("count").alias("claims_count"),
        F.sort_array(F.collect_list(F.struct("place", "count"))).alias("cells"),
    )
    claims_count = F.col("claims_count")
    mix = F.transform(
        "cells",
        lambda x: F.struct(
            (x["place"] - 1).alias("code_no"),
            (x["count"] / claims_count).alias("share"),
        ),
    )
    return providers.filter(claims_count >= min_claims).select(
        "provider_id", claims_count, mix.alias("mix")
    )


def _to_sparse_vector(mix: Column, size: int) -> Column:
    """Convert ``mix`` to a sparse vector via JSON, since Spark has no SQL function to construct one."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": mix["code_no"],
        "values": mix["share"],
    }
    vector = F.struct(*[value.alias(name) for name, value in fields.items()]).alias(
        "vector"
    )
    return F.from_json(
        F.to_json(F.struct(vector)), schemas.columns(vector=VectorUDT())
    )["vector"]


def _with_centroid_distance(assignments: DataFrame) -> DataFrame:
    """Return each provider's cluster number and Euclidean distance to the cluster centroid."""
    clusters = assignments.groupBy("prediction").agg(
        F.min("provider_id").alias("first"), F.count("*").alias("members")
    )
    # Safe to broadcast: one row per cluster.
    clusters = F.broadcast(
        clusters.withColumn(
            "cluster_no", F.row_number().over(Window.orderBy("first")) - 1
        )
    )
    code_shares = (
        assignments.join(clusters, "prediction")
        .select("*", F.inline("mix"))
        .drop("mix")
    )
    share, mean = F.col("share"), F.col("mean")
    centroids = code_shares.groupBy("cluster_no", "code_no").agg(
        (F.sum(share) / F.max("members")).alias("mean")
    )

    # Sum squares as decimals so that subtracting a provider's codes from the centroid total leaves no rounding error.
    def square(value: Column) -> Column:
        return (value * value).cast("decimal(27,25)")

    centroids = centroids.withColumn(
        "all_squares", F.sum(square(mean)).over(Window.partitionBy("cluster_no"))
    )
    sum_squares = F.sum(square(share - mean)) + (
        F.max("all_squares") - F.sum(square(mean))
    )
    joined = lookup_join(code_shares, centroids, ["cluster_no", "code_no"])
    return joined.groupBy("provider_id", "claims_count", "cluster_no").agg(
        F.sqrt(sum_squares).alias("distance")
    )


def _variance(count: Column, total: Column, sum_squares: Column) -> Column:
    """Compute the population variance of integers from their count, sum and sum of squares.

    Uses decimals to avoid catastrophic cancellation, and falls back to doubles only beyond 38 digits.
    """

    def compute_numerator(dtype: str) -> Column:
        return F.try_multiply(sum_squares.cast(dtype), count) - F.try_multiply(
            total.cast(dtype), total.cast(dtype)
        )

    return safe_divide(
        F.coalesce(compute_numerator("decimal(38,0)"), compute_numerator("double")),
        F.pow(count, 2),
    )
