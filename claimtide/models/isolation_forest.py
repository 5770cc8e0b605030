"""Unsupervised anomaly scores for provider-days, as a benchmark for the spike rule.

Implements the isolation forest of Liu, Ting and Zhou (2008): anomalies are isolated in fewer random splits
than normal rows. Spark draws a small subsample of the full dataset for each tree, builds the trees in
parallel, and scores every row in Arrow batches.
"""

import math
import sys
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimtide.functions.money import safe_divide
from claimtide.operators.gold import DAY_KEY, cast_claim_date
from claimtide.operators.ordering import SLICE_ROWS, with_running_totals
from claimtide.runtime.scratch import materialize

# Pickle this module by value so that it doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEATURES = (
    "claims_count",
    "total_billed",
    "avg_billed_amount",
    "rolling_7day_avg_billed",
    "spike_ratio",
)
ANOMALY_FRACTION = Fraction(1, 100)
NUM_TREES = 100

# The subsample is small by design: in large samples, anomalies mask each other.
ROWS_PER_TREE = 256

_SCORE_BINS = 1000


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees, stored one per array row. The children of node ``i`` are ``2i + 1`` and ``2i + 2``."""

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray
    sample_rows: int

    def score(self, points: np.ndarray) -> np.ndarray:
        """Return an anomaly score in [0, 1] for each row of ``points``. About 0.5 or less is normal."""
        values = points.ravel()
        row_offsets = np.arange(len(points)) * points.shape[1]
        total_path_length = np.zeros(len(points))
        for features, thresholds, path_lengths in zip(
            self.features, self.cuts, self.path_lengths
        ):
            node = np.zeros(len(points), dtype=np.intp)
            for _ in range(_max_tree_depth(self.sample_rows)):
                node = (
                    2 * node
                    + 1
                    + (values[row_offsets + features[node]] > thresholds[node])
                )
            total_path_length += path_lengths[node]
        return 2 ** -(
            total_path_length
            / max(len(self.cuts) * _mean_path_length(self.sample_rows), 1)
        )


def score_provider_days(
    daily: DataFrame,
    num_trees: int = NUM_TREES,
    rows_per_tree: int = ROWS_PER_TREE,
    seed: int = 0,
) -> DataFrame:
    """Compute ``anomaly_score`` and ``is_anomaly`` for provider-days with a date, average and positive baseline."""
    average = F.col("avg_billed_amount")
    baseline = F.col("rolling_7day_avg_billed")
    provider_days = materialize(
        cast_claim_date(
            daily.where(
                F.col("claim_date").isNotNull() & average.isNotNull() & (baseline > 0)
            )
        )
        .withColumn("spike_ratio", safe_divide(average, baseline))
        .select(
            *DAY_KEY,
            "is_billing_spike",
            *[F.col(name).cast("double") for name in FEATURES]
        )
    )
    forest = fit_forest(
        provider_days.select(*DAY_KEY, *FEATURES), num_trees, rows_per_tree, seed
    )

    @F.pandas_udf("double")
    def anomaly_score(features: pd.DataFrame) -> pd.Series:
        return pd.Series(forest.score(features.to_numpy()))

    score = anomaly_score(F.struct(*FEATURES)).alias("anomaly_score")
    return flag_top_fraction(
        materialize(provider_days.select(*DAY_KEY, "is_billing_spike", score))
    )


def fit_forest(
    provider_days: DataFrame,
    num_trees: int = NUM_TREES,
    rows_per_tree: int = ROWS_PER_TREE,
    seed: int = 0,
) -> IsolationForest:
    """Fit each tree on its own subsample of up to ``rows_per_tree`` provider-days."""
    sample_size = min(provider_days.count(), rows_per_tree)

    def fit_tree(sample: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(sample["tree"].iloc[0])
        nodes = _build_tree(
            sample[list(FEATURES)].to_numpy(),
            _max_tree_depth(sample_size),
            np.random.default_rng([seed, tree_id]),
        )
        return pd.DataFrame([(tree_id, *nodes)])

    per_tree = (
        sample_rows_per_tree(provider_days, num_trees, rows_per_tree, seed)
        .select("tree", *FEATURES)
        .groupBy("tree")
    )
    schema = (
        "tree int, features array<long>, cuts array<double>, path_lengths array<double>"
    )
    trees = sorted(per_tree.applyInPandas(fit_tree, schema).collect())
    arrays = (
        np.array([tree[name] for tree in trees])
        for name in ("features", "cuts", "path_lengths")
    )
    return IsolationForest(*arrays, sample_size)


def sample_rows_per_tree(
    provider_days: DataFrame, num_trees: int, rows_per_tree: int, seed: int
) -> DataFrame:
    """Assign rows to a ``tree`` by hash and keep the lowest hashes per tree, independently of partitioning.

    If there are too few rows to fill every tree's sample, each row is replicated to several trees.
    """
    num_replicas = min(
        num_trees,
        math.ceil(2 * num_trees * rows_per_tree / max(provider_days.count(), 1)),
    )
    first_tree = F.pmod(F.xxhash64(F.lit(seed), *DAY_KEY), F.lit(num_trees))
    replicated = provider_days.withColumn(
        "offer", F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    ).withColumn("tree", ((first_tree + F.col("offer")) % num_trees).cast("int"))
    rank = F.row_number().over(
        Window.partitionBy("tree").orderBy(
            F.xxhash64(*DAY_KEY, "tree", F.lit(seed)), *DAY_KEY
        )
    )
    return (
        replicated.withColumn("place", rank)
        .where(F.col("place") <= rows_per_tree)
        .drop("offer", "place")
    )


def flag_top_fraction(
    scored: DataFrame,
    fraction: Fraction = ANOMALY_FRACTION,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add ``is_anomaly``: true for exactly the top ``fraction`` of rows, rounded up, with ties broken by key.

    A score histogram identifies the bin containing the cutoff, so only the rows in that bin need to be
    ranked.
    """
    score = F.col("anomaly_score")
    score_bin = F.col("step")
    binned = scored.withColumn("step", F.floor(score * _SCORE_BINS))
    histogram = sorted(binned.groupBy(score_bin).count().collect(), reverse=True)
    remaining = math.ceil(fraction * sum(count for _, count in histogram))
    cutoff_bin = 0
    for cutoff_bin, count in histogram:
        if count >= remaining:
            break
        remaining -= count

    classified = binned.where(score_bin != cutoff_bin).select(
        *scored.columns, (score_bin > cutoff_bin).alias("is_anomaly")
    )
    cutoff_rows = binned.where(score_bin == cutoff_bin).withColumn("descending", -score)
    ranked = with_running_totals(
        cutoff_rows, ["step"], ["descending", *DAY_KEY], {"place": F.lit(1)}, slice_rows
    )
    return classified.union(ranked.select(*scored.columns, F.col("place") <= remaining))


def _max_tree_depth(sample_size: int) -> int:
    return max(sample_size - 1, 0).bit_length()


def _build_tree(
    points: np.ndarray, max_depth: int, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    num_nodes = 2 ** (max_depth + 1) - 1
    features = np.zeros(num_nodes, dtype=np.int64)
    thresholds = np.full(num_nodes, np.inf)
    path_lengths = np.zeros(num_nodes)
    stack = [(0, 0, points)]
    while stack:
        node, depth, samples = stack.pop()
        low = samples.min(axis=0)
        high = samples.max(axis=0)
        splittable_features = np.flatnonzero(low < high)
        if depth == max_depth or not len(splittable_features):
            # Thresholds from a leaf down are infinite, so traversal ends at its leftmost descendant on the last level.
            path_lengths[(node + 1) * 2 ** (max_depth - depth) - 1] = (
                depth + _mean_path_length(len(samples))
            )
            continue
        feature = features[node] = splittable_features[
            rng.integers(len(splittable_features))
        ]
        thresholds[node] = min(
            rng.uniform(low[feature], high[feature]),
            np.nextafter(high[feature], -np.inf),
        )
        right_mask = samples[:, feature] > thresholds[node]
        stack += [
            (2 * node + 1, depth + 1, samples[~right_mask]),
            (2 * node + 2, depth + 1, samples[right_mask]),
        ]
    return features, thresholds, path_lengths


def _mean_path_length(n: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n`` rows."""
    return (
        2 * (math.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n
        if n > 2
        else max(n - 1, 0)
    )
