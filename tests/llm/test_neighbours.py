"""Test approximate nearest neighbour search against brute force."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from claimtide.llm.neighbours import SearchConfig, nearest_neighbours
from claimtide.llm.projection_forest import ProjectionForest
from tests.helpers import rows


def make_vectors_df(spark, pairs):
    ids, embeddings = zip(*pairs) if pairs else ((), ())
    table = pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(embeddings, pa.list_(pa.float32())),
        }
    )
    return spark.createDataFrame(table).coalesce(2)


def clustered(count, dim=24):
    """Generate vectors clustered around 40 centres, with widely varying norms."""
    rng = np.random.default_rng(0)
    points = rng.normal(size=(40, dim))[
        rng.integers(40, size=count)
    ] + 0.4 * rng.normal(size=(count, dim))
    return (points * rng.lognormal(0, 0.3, (count, 1))).astype(np.float32)


@pytest.mark.parametrize(
    ("points", "search"),
    [
        (
            np.random.default_rng(1).normal(size=(3000, 32)).astype(np.float32),
            SearchConfig(),
        ),
        (
            clustered(3000),
            SearchConfig(sample_values=24 * 200, pilot_queries=60, tile_values=24 * 50),
        ),
    ],
    ids=["without structure", "clustered, from a small sample, in tiles"],
)
def test_recall_is_at_least_90_percent_with_exact_scores(spark, points, search):
    vectors_df = make_vectors_df(spark, list(enumerate(points)))
    actual = rows(
        nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 20 = 0"), 10, search)
    )
    scores = points.astype(float) @ points.astype(float).T
    np.fill_diagonal(scores, -np.inf)
    queries = range(0, len(points), 20)
    assert [row[:2] for row in actual] == [
        (query, rank) for query in queries for rank in range(1, 11)
    ]
    assert [row[3] for row in actual] == pytest.approx(
        [scores[query, neighbour] for query, _, neighbour, _ in actual], rel=1e-12
    )
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3]))
    ground_truth = {
        (query, neighbour)
        for query in queries
        for neighbour in np.argsort(-scores[query])[:10]
    }
    assert len(
        ground_truth & {(query, neighbour) for query, _, neighbour, _ in actual}
    ) >= 0.9 * len(ground_truth)


def test_search_visits_each_leaf_once_starting_with_query_leaves():
    points = clustered(500).astype(float)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    forest = ProjectionForest(points, radius=1.0, trees=3, leaves=10, seed=0)
    visit_order = list(forest.search(points[0]))
    leaf_ids = forest.leaves_of(points)
    assert sorted(visit_order) == list(range(30)) and set(visit_order[:3]) == set(
        leaf_ids[0]
    )
    assert set(np.bincount(leaf_ids.ravel())) <= {49, 50, 51}


def test_ties_between_duplicate_vectors_break_by_lowest_id(spark):
    vectors_df = make_vectors_df(
        spark,
        [
            (vec_id, [1.0, 2.0] if vec_id % 3 else [0.1, vec_id / 1000])
            for vec_id in range(900)
        ],
    )
    actual = rows(
        nearest_neighbours(vectors_df, vectors_df.filter("vec_id in (1, 800)"), 3)
    )
    assert [(query, neighbour) for query, _, neighbour, _ in actual] == [
        (1, 2),
        (1, 4),
        (1, 5),
        (800, 1),
        (800, 2),
        (800, 4),
    ]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    valid_rows = [
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (11, [-2.0]),
        (12, [0.0, 1.0]),
        (12, [3.0, 4.0, 5.0]),
    ]
    vectors_df = make_vectors_df(
        spark, [*enumerate(invalid_vectors), (None, [9.0, 9.0]), *valid_rows]
    )
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(["query_id", "score", "rank", "leaves", "copy"], F.lit("mine"))
    )
    assert rows(nearest_neighbours(vectors_df, vectors_df, 5)) == [
        (10, 1, 12, 3),
        (10, 2, 11, -2),
        (11, 1, 10, -2),
        (11, 2, 12, -6),
        (12, 1, 10, 3),
        (12, 2, 11, -6),
    ]


def test_single_vector_and_empty_table_have_no_neighbours(spark):
    single_df = make_vectors_df(spark, [(0, [1.0])])
    empty_df = make_vectors_df(spark, [])
    assert (
        rows(nearest_neighbours(single_df, single_df, 3))
        == rows(nearest_neighbours(empty_df, single_df, 3))
        == []
    )
