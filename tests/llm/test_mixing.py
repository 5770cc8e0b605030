"""Test per-source targets, tree-based shard allocation, and the mixed output documents."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimtide.llm.mixing import (
    compute_capped_targets,
    assign_blocks_to_shards,
    mixed_documents,
    permute,
    plan_mix,
    compute_shard_allocation,
)
from tests.helpers import rows
from tests.llm.corpus import (
    TextGenerator,
    documents,
    make_edge_case_documents,
    make_edge_case_records,
    words_of,
)

WEIGHTS = {"large": 1, "small": 6, None: 2}
OPTIONS = {"budget": 1.0, "max_epochs": 2, "block_words": 64, "shard_blocks": 16}


@pytest.fixture(scope="module")
def records():
    generator = TextGenerator()
    sources = ["large"] * 6 + ["small", None, None, "unwanted"]
    return [
        (doc_id, f" {generator.prose(2)}\n", None, sources[doc_id % 10])
        for doc_id in range(300)
    ]


def test_excess_is_redistributed_until_no_source_exceeds_its_cap():
    assert compute_capped_targets([10, 50, 1000, 0], [5, 2, 1, 9], 0.5, 2) == [
        20,
        100,
        410,
        0,
    ]
    assert compute_capped_targets([100, 100], [3, 1], 1.0, 2) == [150, 50]
    assert compute_capped_targets([10, 10, 10], [1, 1, 0], 5.0, 2) == [20, 20, 0]
    with pytest.raises(ValueError, match="negative"):
        compute_capped_targets([1], [-1], 1.0, 1)


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permute_returns_key_dependent_permutation(size):
    first, second = (
        permute(np.arange(size), np.full(size, size), np.full(size, key << 40, "u8"))
        for key in (1, 2)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 16 or (first != second).mean() > 0.5


def test_shard_allocation_matches_hypergeometric_mean_and_variance():
    quotas = np.array([600, 300, 100])
    allocations = np.array(
        [compute_shard_allocation(quotas, 3, 5, seed)[1] for seed in range(2000)]
    )
    proportions = quotas / 1000
    assert allocations.mean(axis=0) == pytest.approx(200 * proportions, rel=0.02)
    assert allocations.var(axis=0) == pytest.approx(
        200 * proportions * (1 - proportions) * 800 / 999, rel=0.1
    )


def test_blocks_are_assigned_exactly_once_and_shards_are_balanced(spark):
    quotas = [500, 0, 37, 1]
    assignments = rows(
        assign_blocks_to_shards(spark, np.array(quotas), shard_blocks=50, seed=1)
    )
    assert [row[:2] for row in assignments] == [
        (source, block) for source in range(4) for block in range(quotas[source])
    ]
    assert sorted(set(Counter(shard for *_, shard in assignments).values())) == [48, 49]


def test_each_source_meets_target_with_at_most_one_truncated_document(spark, records):
    usage = (
        plan_mix(documents(spark, records), WEIGHTS, **OPTIONS)
        .usage()
        .toPandas()
        .fillna({"source": "null"})
    )
    assert usage.sort_values("doc_id")["size"].tolist() == [
        len(words_of(text)) for _, text, *_ in records
    ]
    assert usage["taken"].between(0, 2 * usage["size"]).all()
    for _, group in usage.groupby("source"):
        assert group["taken"].sum() == round(group["target"].max()) and set(
            group["source_size"]
        ) == {group["size"].sum()}
        assert (group["taken"] % group["size"] != 0).sum() <= 1 and group[
            "uses"
        ].max() - group["uses"].min() <= 1
    assert usage.groupby("source")["uses"].max().to_dict() == {
        "large": 1,
        "null": 2,
        "small": 2,
        "unwanted": 0,
    }


def test_output_matches_plan_regardless_of_partitioning(spark, records):
    docs_df = documents(spark, records)

    def run_mix(df, seed=0):
        plan = plan_mix(df, WEIGHTS, seed=seed, **OPTIONS)
        return rows(
            mixed_documents(df, plan),
            "shard",
            "position",
            "doc_id",
            "text",
            "words",
            "source",
        )

    actual = run_mix(docs_df)
    assert actual == run_mix(docs_df.repartition(5)) != run_mix(docs_df, seed=1)
    for *_, doc_id, text, word_count, _ in actual:
        assert records[doc_id][1].startswith(text) and len(words_of(text)) == word_count
    assert sum(row[4] for row in actual) == pytest.approx(
        sum(len(words_of(text)) for _, text, *_ in records), abs=1
    )
    shard_sizes = Counter(row[0] for row in actual)
    expected_positions = [
        (shard, i + 1)
        for shard in range(len(shard_sizes))
        for i in range(shard_sizes[shard])
    ]
    assert [row[:2] for row in actual] == expected_positions
    assert len(shard_sizes) > 8 and all(
        len({row[5] for row in actual if row[0] == shard}) > 1 for shard in shard_sizes
    )


def test_mixes_edge_case_rows(spark):
    edge_case_df = make_edge_case_documents(spark)
    plan = plan_mix(
        edge_case_df, lambda sources: [1] * len(sources), budget=2.0, max_epochs=2
    )
    expected_sizes = Counter(
        (row[0], len(words_of(row[1]))) for row in set(make_edge_case_records())
    )
    assert (
        Counter(
            rows(
                plan.usage().where(F.col("taken") == 2 * F.col("size")),
                "doc_id",
                "size",
            )
        )
        == expected_sizes
    )
    actual = rows(mixed_documents(edge_case_df, plan), "doc_id", "text", "size")
    assert Counter(actual) == {
        (doc_id, text, "mine"): 2
        for doc_id, text, *_ in make_edge_case_records()
        if words_of(text)
    }
