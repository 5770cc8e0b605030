"""Test SimHash fingerprints and near-duplicate groups against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from claimtide.llm.near_duplicates import (
    drop_near_duplicates,
    find_fingerprint_edges,
    near_duplicate_groups,
)
from tests.helpers import rows
from tests.llm.corpus import (
    TextGenerator,
    documents,
    make_edge_case_documents,
    make_edge_case_records,
    words_of,
)


def simhash(text):
    words = words_of(text)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: node for node in nodes}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if components[src] != components[dst]
    ]:
        for src, dst in unmerged_edges:
            components[src] = components[dst] = min(components[src], components[dst])
    return components


def find_hamming_pairs(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def test_groups_match_brute_force(spark):
    generator = TextGenerator()
    texts = ["a", "A", "a\tb", "a b c", "É b", "é b", "x y z x y z x y z", "", None]
    for _ in range(6):
        words = generator.words(300)
        for _ in range(12):
            words[generator.random.randrange(300)] = "changed"
            texts.append(" ".join(words))
    generator.random.shuffle(texts)
    fingerprints = dict(enumerate(map(simhash, texts)))
    components = find_connected_components(
        fingerprints, find_hamming_pairs(fingerprints, 3)
    )
    assert any(
        (fingerprints[doc_id] ^ fingerprints[group_id]).bit_count() > 3
        for doc_id, group_id in components.items()
    )
    actual = rows(near_duplicate_groups(documents(spark, texts)))
    assert [
        (doc_id, fingerprint % 2**64) for doc_id, fingerprint, _ in actual
    ] == list(fingerprints.items())
    assert [group_id for *_, group_id in actual] == list(components.values())


@pytest.mark.parametrize(
    ("distance", "tile_size"), [(3, 1024), (3, 16), (0, 16), (5, 64)]
)
def test_grid_join_components_match_brute_force(spark, distance, tile_size):
    rng, values = random.Random(distance), set()
    for _ in range(150):
        centre = rng.getrandbits(64)
        values |= {
            centre,
            centre
            ^ sum(
                1 << bit for bit in rng.sample(range(64), distance + rng.randrange(2))
            ),
        }
    values |= {centre ^ rng.getrandbits(18) for _ in range(200)}
    signed = np.array(sorted(values), np.uint64).view(np.int64)
    edges = rows(
        find_fingerprint_edges(
            spark.createDataFrame(pa.table({"fingerprint": signed})),
            distance,
            tile_size,
        )
    )
    fingerprints = dict(zip(signed.tolist(), signed.tolist()))
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_hamming_pairs(fingerprints, distance)
    )


def test_dense_fingerprint_cluster_yields_far_fewer_edges_than_pairs(spark):
    cluster_df = spark.range(2048).toDF("fingerprint")
    assert 2047 <= find_fingerprint_edges(cluster_df, tile_size=64).count() < 30_000


def test_groups_edge_case_rows(spark):
    actual = rows(near_duplicate_groups(make_edge_case_documents(spark)))
    expected = {
        (doc_id, simhash(text)) for doc_id, text, *_ in make_edge_case_records()
    }
    assert {
        (doc_id, fingerprint % 2**64) for doc_id, fingerprint, _ in actual
    } == expected
    assert [group_id for _, _, group_id in actual] == [
        None,
        0,
        0,
        0,
        3,
        4,
        5,
        5,
        6,
        6,
        7,
    ]


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    edge_case_df = make_edge_case_documents(spark)
    deduplicated_df = drop_near_duplicates(edge_case_df)
    assert [doc_id for (doc_id,) in rows(deduplicated_df, "doc_id")] == [
        None,
        0,
        3,
        4,
        5,
        6,
        6,
        7,
    ]
    assert deduplicated_df.columns == edge_case_df.columns and set(
        rows(deduplicated_df)
    ) <= set(rows(edge_case_df))


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="max_distance"):
        find_fingerprint_edges(spark.range(1).toDF("fingerprint"), 30)
