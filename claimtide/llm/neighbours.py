"""Batch approximate nearest neighbour search by inner product.

A forest of random-projection trees is fitted on a sample and shipped to the executors. Every vector is indexed in one
leaf of each tree, and every query probes its best leaves from the forest's priority queue. Queries and vectors are then
cogrouped by leaf, and the candidates are ranked by their exact scores.

The number of leaves to probe depends on the data, so it is calibrated on a few pilot queries: their true neighbours
are computed by brute force, and the probe count is set to reach the target recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimtide.llm.arrays import find_run_offsets, expand_segments
from claimtide.llm.batches import to_list_array
from claimtide.llm.projection_forest import ProjectionForest
from claimtide.llm.samples import sample_bottom_k
from claimtide.runtime.scratch import materialize

_SCORED_SCHEMA = "query_id long, vec_id long, score double"
_SCORE_BATCH_SIZE = 1 << 20
_SAMPLE_ROWS_PER_LEAF = 8


@dataclass(frozen=True)
class SearchConfig:
    """Settings for building and searching the index.

    The forest is fitted on at most ``sample_values`` scalar values, which also bounds its size. ``pilot_queries``
    queries calibrate the probe count for the target ``recall``. A task compares at most ``tile_values`` values per side
    at a time; a leaf whose vectors or queries exceed that is split across tasks.
    """

    trees: int = 6
    recall: float = 0.96
    sample_values: int = 1 << 22
    pilot_queries: int = 256
    tile_values: int = 1 << 21
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return the approximate top ``k`` per query: ``query_id``, ``rank``, ``vec_id`` and ``score`` (inner product).

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own id. Scores
    are exact in double precision, and ties go to the smaller id. A row is dropped if its id is null, or if its vector
    is null, empty, all zeros, or contains a null or non-finite value. Duplicate ids resolve to the lexicographically
    greatest vector. Shorter vectors are zero-padded.
    """
    vectors_df = materialize(_drop_excess_duplicates(_clean_vectors(vectors), k + 1))
    queries_df = materialize(_clean_vectors(queries))
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    num_vectors, dim, max_squared_norm = vectors_df.agg(
        F.count("*"), F.max(F.size("embedding")), F.max(squared_norm)
    ).first()
    query_dim = queries_df.agg(F.max(F.size("embedding"))).first()[0]
    if not num_vectors or not query_dim:
        return _rank_top_k(vectors.sparkSession.createDataFrame([], _SCORED_SCHEMA), k)
    dim = max(dim, query_dim)

    sample_key = F.xxhash64("vec_id", F.lit(config.seed))
    sample = _to_matrix(
        sample_bottom_k(
            vectors_df, sample_key, max(1, config.sample_values // dim)
        ).toArrow()["embedding"],
        dim,
    )
    leaves_per_tree = min(
        math.isqrt(num_vectors) // 2, len(sample) // _SAMPLE_ROWS_PER_LEAF
    )
    forest = ProjectionForest(
        sample,
        math.sqrt(max_squared_norm) or 1.0,
        config.trees,
        leaves_per_tree,
        config.seed,
    )

    @F.arrow_udf("array<int>")
    def assign_leaves(embeddings: pa.Array) -> pa.Array:
        leaf_ids = forest.leaves_of(_to_matrix(embeddings, dim))
        return to_list_array(
            np.arange(len(leaf_ids) + 1) * config.trees, leaf_ids.ravel()
        )

    indexed_df = materialize(
        vectors_df.withColumn("leaves", assign_leaves("embedding"))
    )
    leaf_sizes = _count_rows_per_leaf(indexed_df, forest)
    pilot_queries = sample_bottom_k(
        queries_df, sample_key, config.pilot_queries
    ).toArrow()
    num_probes = _estimate_num_probes(
        forest, indexed_df, pilot_queries, dim, k, config.recall
    )

    @F.arrow_udf("array<int>")
    def select_probe_leaves(embeddings: pa.Array) -> pa.Array:
        # A vector is indexed once per tree, so this many entries guarantee k distinct vectors besides the query itself.
        min_entries = (k + 1) * config.trees
        leaf_ids = [
            _select_leaves(forest.search(query), num_probes, leaf_sizes, min_entries)
            for query in _to_matrix(embeddings, dim)
        ]
        return pa.array(leaf_ids, pa.list_(pa.int32()))

    probes_df = materialize(
        queries_df.withColumn("leaves", select_probe_leaves("embedding"))
    )
    rows_per_tile = max(1, config.tile_values // dim)
    tile_counts = {
        "leaf": np.arange(forest.leaves, dtype=np.int32),
        "vector_tiles": -(-leaf_sizes // rows_per_tile),
        "query_tiles": -(-_count_rows_per_leaf(probes_df, forest) // rows_per_tile),
    }
    tiles_df = F.broadcast(
        vectors.sparkSession.createDataFrame(pa.table(tile_counts)).filter(
            "vector_tiles * query_tiles > 0"
        )
    )
    cogrouped = _group_by_tile(probes_df, tiles_df, "query", "vector").cogroup(
        _group_by_tile(indexed_df, tiles_df, "vector", "query")
    )
    return _rank_top_k(
        cogrouped.applyInArrow(
            lambda left, right: _score_top_k(left, right, dim, k), _SCORED_SCHEMA
        ),
        k,
    )


def _clean_vectors(df: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return F.coalesce(F.abs(value) < math.inf, F.lit(False))

    is_valid = F.forall("embedding", is_finite) & F.exists(
        "embedding", lambda value: value != 0
    )
    valid_df = df.filter(F.col("vec_id").isNotNull() & is_valid)
    return valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("embedding").alias("embedding")
    )


def _drop_excess_duplicates(df: DataFrame, max_copies: int) -> DataFrame:
    """Keep the ``max_copies`` smallest ids per embedding. Ties go to the smaller id, so the rest are never needed."""
    row_number = F.row_number().over(
        Window.partitionBy(F.xxhash64("embedding"), "embedding").orderBy("vec_id")
    )
    return (
        df.withColumn("copy", row_number)
        .filter(F.col("copy") <= max_copies)
        .drop("copy")
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    matrix = np.zeros((len(embeddings), dim))
    matrix[np.arange(dim) < embeddings.value_lengths().to_numpy()[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return matrix


def _count_rows_per_leaf(df: DataFrame, forest: ProjectionForest) -> np.ndarray:
    counts = (
        df.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count().toArrow()
    )
    return np.bincount(
        counts["leaf"].to_numpy(), counts["count"].to_numpy(), forest.leaves
    ).astype(np.int64)


def _estimate_num_probes(
    forest: ProjectionForest,
    indexed_df: DataFrame,
    pilot_queries: pa.Table,
    dim: int,
    k: int,
    recall: float,
) -> int:
    """Return the number of leaves that ``pilot_queries`` must probe to reach the target ``recall``."""

    def score_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _score_top_k(pilot_queries, pa.table(batch), dim, k).to_batches()

    ground_truth_df = _rank_top_k(
        indexed_df.drop("leaves").mapInArrow(score_brute_force, _SCORED_SCHEMA), k
    )
    neighbours_df = indexed_df.select("vec_id", "leaves").join(
        F.broadcast(ground_truth_df), "vec_id"
    )
    neighbour_leaves = dict(
        neighbours_df.groupBy("query_id").agg(F.collect_list("leaves")).collect()
    )
    probes_needed = []
    for query_id, query in zip(
        pilot_queries["vec_id"].to_pylist(), _to_matrix(pilot_queries["embedding"], dim)
    ):
        missing = neighbour_leaves.get(query_id, [])
        for num_probes, leaf in enumerate(forest.search(query), start=1):
            if not missing:
                break
            probes_needed += [num_probes for leaves in missing if leaf in leaves]
            missing = [leaves for leaves in missing if leaf not in leaves]
    return int(np.quantile(probes_needed or [1], recall, method="higher"))


def _select_leaves(
    leaves: Iterator[int], num_probes: int, leaf_sizes: np.ndarray, min_entries: int
) -> list[int]:
    """Take the first ``num_probes`` leaves, then add more until they contain at least ``min_entries`` entries."""
    selected = list(islice(leaves, num_probes))
    num_entries = leaf_sizes[selected].sum()
    while num_entries < min_entries and (leaf := next(leaves, None)) is not None:
        selected.append(leaf)
        num_entries += leaf_sizes[leaf]
    return selected


def _group_by_tile(df: DataFrame, tiles_df: DataFrame, side: str, other_side: str):
    """Group by leaf and tile pair, hashing each row to one ``side`` tile and replicating it to every ``other_side`` tile."""
    return (
        df.select("vec_id", "embedding", F.explode("leaves").alias("leaf"))
        .join(tiles_df, "leaf")
        .withColumn(
            f"{side}_tile", F.pmod(F.xxhash64("vec_id"), F.col(f"{side}_tiles"))
        )
        .withColumn(
            f"{other_side}_tile",
            F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_tiles") - 1)),
        )
        .select("leaf", "query_tile", "vector_tile", "vec_id", "embedding")
        .groupBy("leaf", "query_tile", "vector_tile")
    )


def _score_top_k(queries: pa.Table, vectors: pa.Table, dim: int, k: int) -> pa.Table:
    """Return the ``k`` highest-scoring ``vectors`` for each query.

    A matrix product selects the candidates. Its rounding error depends on the matrix shapes, so candidate scores are
    recomputed by summing in component order, which gives a pair the same score in every leaf.
    """
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = vectors["vec_id"].to_numpy()
    query_matrix = _to_matrix(queries["embedding"], dim)
    vec_matrix = _to_matrix(vectors["embedding"], dim)
    results = [
        pa.table(
            {"query_id": query_ids[:0], "vec_id": vec_ids[:0], "score": np.zeros(0)}
        )
    ]
    error_bounds = (
        4
        * dim
        * np.finfo(float).eps
        * np.abs(query_matrix).sum(axis=1)
        * np.abs(vec_matrix).max(initial=0)
    )
    batch_size = max(1, _SCORE_BATCH_SIZE // max(len(vec_ids), k * dim))
    cutoff_idx = max(0, len(vec_ids) - k - 1)
    for start in range(0, len(query_ids) if len(vec_ids) else 0, batch_size):
        approx_scores = query_matrix[start : start + batch_size] @ vec_matrix.T
        thresholds = (
            np.partition(approx_scores, cutoff_idx, axis=1)[:, cutoff_idx]
            - error_bounds[start : start + batch_size]
        )
        query_idx, vec_idx = np.nonzero(
            (approx_scores >= thresholds[:, None])
            & (query_ids[start : start + batch_size, None] != vec_ids)
        )
        query_idx += start
        scores = np.zeros(len(query_idx))
        for query_component, vec_component in zip(query_matrix.T, vec_matrix.T):
            scores += query_component[query_idx] * vec_component[vec_idx]
        order = np.lexsort((vec_ids[vec_idx], -scores, query_idx))
        top_k = order[expand_segments(np.diff(find_run_offsets(query_idx)))[1] < k]
        results.append(
            pa.table(
                {
                    "query_id": query_ids[query_idx[top_k]],
                    "vec_id": vec_ids[vec_idx[top_k]],
                    "score": scores[top_k],
                }
            )
        )
    return pa.concat_tables(results)


def _rank_top_k(scored_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct vectors per query. Each task prunes its own rows before the shuffle."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        scored_df.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
        .distinct()
    )
