"""Test benchmark decontamination against a brute-force comparison of every window."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from claimtide.llm.decontamination import (
    BenchmarkIndex,
    MatchConfig,
    drop_contaminated,
    with_leaks,
)
from claimtide.llm.words import tokenize_alphanumeric, shingle_hashes
from tests.helpers import get_final_plan, rows
from tests.llm.corpus import (
    TextGenerator,
    make_benchmark_df,
    documents,
    make_edge_case_documents,
    make_edge_case_records,
)


def weighted_shingles(text, width):
    words = re.findall(r"[^\W_]+", text.lower())
    hashes = shingle_hashes(
        tokenize_alphanumeric(pa.array([text])).hashes(), width
    ).tolist()
    weights = [min(len(word.encode()), 16) for word in words]
    return [
        (hashes[start], sum(weights[start : start + width]))
        for start in range(len(words) - width + 1)
    ]


def simhash(shingles):
    hashes, weights = (np.array(column, np.uint64) for column in zip(*shingles))
    votes = weights @ (hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1)
    return sum(1 << bit for bit in range(64) if 2 * votes[bit] > weights.sum())


def find_best_window(text, item, config):
    width = config.shingle_words
    doc_shingles = weighted_shingles(text, width)
    item_shingles = weighted_shingles(item, width)
    matches = []
    for start in range(
        max(len(doc_shingles) - len(item_shingles) + 1, bool(doc_shingles))
    ):
        window = doc_shingles[start : start + len(item_shingles)]
        bags = Counter(window), Counter(item_shingles)
        intersection, union = (
            sum(weight for _, weight in bag.elements())
            for bag in (bags[0] & bags[1], bags[0] | bags[1])
        )
        distance = (simhash(window) ^ simhash(item_shingles)).bit_count()
        if intersection / union >= config.min_similarity:
            matches.append(
                (start, start + len(window) + width - 1, distance, intersection / union)
            )
    return max(matches, key=lambda window: window[-1], default=None)


def leaks(docs_df, benchmark_df, *options):
    return rows(
        with_leaks(docs_df, benchmark_df, *options).select("doc_id", F.inline("leaks"))
    )


@pytest.mark.parametrize(
    ("matching", "index_bytes"),
    [(MatchConfig(), 10**6), (MatchConfig(2, 17, 0.5), 500)],
)
def test_leaks_match_brute_force(spark, matching, index_bytes):
    generator = TextGenerator("south")
    items, texts = [generator.line(count) for count in (14, 30, 30, 90)], [
        generator.line(60)
    ]
    for item in items:
        words = item.split()
        edited = " ".join([*words[:9], "changed", *words[10:]])
        quotes = [
            item,
            ", ".join(words).upper(),
            edited,
            " ".join(words[: len(words) // 2]),
            f"{item} {item}",
        ]
        texts += [
            f"{generator.line(9)} {quote} {generator.line(9)}" for quote in quotes
        ] + [item, " ".join(words[1:])]
    expected = [
        (doc_id, item_id, *window)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (window := find_best_window(text, item, matching))
    ]
    assert len(expected) > 20 and any(leak[-1] < 1 for leak in expected)
    assert (
        leaks(
            documents(spark, texts),
            make_benchmark_df(spark, items),
            matching,
            index_bytes,
        )
        == expected
    )


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(radius=0)])
def test_finds_similar_windows_regardless_of_hamming_distance(spark, matching):
    generator = TextGenerator("south")
    items = [generator.line(55) for _ in range(300)]
    texts = []
    for words in map(str.split, items):
        texts.append(
            " ".join(
                [
                    *generator.words(3),
                    *words[:27],
                    "changed",
                    *words[28:],
                    *generator.words(3),
                ]
            )
        )
    windows = (
        find_best_window(text, item, matching) for text, item in zip(texts, items)
    )
    expected = [(i, i, *window) for i, window in enumerate(windows) if window]
    assert any(distance > matching.radius for *_, distance, _ in expected)
    assert (
        leaks(documents(spark, texts), make_benchmark_df(spark, items), matching)
        == expected
    )


def test_embedded_partial_quote_needs_more_overlap_than_standalone_quote(spark):
    words, filler = ([f"{prefix}{i:03}" for i in range(104)] for prefix in "ab")
    texts = [
        words[: 4 + 79],
        words[: 4 + 80],
        words[: 4 + 88] + filler,
        words[: 4 + 89] + filler,
    ]
    actual = leaks(
        documents(spark, map(" ".join, texts)),
        make_benchmark_df(spark, [" ".join(words)]),
    )
    assert [leak[0] for leak in actual] == [1, 3]


@pytest.mark.parametrize("radius", [0, 7, 15, 16])
def test_index_finds_all_fingerprints_within_radius(radius):
    item = TextGenerator().line(20)
    rng = np.random.default_rng(0)
    index = BenchmarkIndex(
        pa.record_batch({"item_id": [7], "text": [item]}), 5, MatchConfig(radius=radius)
    )
    interleaved_bits = [8 * block + bit for bit in range(8) for block in range(8)]
    flips = [interleaved_bits[:count] for count in range(20)] + [
        rng.permutation(64)[: count % 20] for count in range(400)
    ]
    queries = np.array(
        [
            simhash(weighted_shingles(item, 5)) ^ sum(1 << int(bit) for bit in bits)
            for bits in flips
        ],
        "u8",
    )
    query_indices, _, distances = index.within_radius(queries, size=16)
    assert list(zip(query_indices, distances)) == [
        (i, len(bits)) for i, bits in enumerate(flips) if len(bits) <= radius
    ]
    assert not len(index.within_radius(queries, size=17)[0])


def test_windows_do_not_cross_document_boundaries(spark):
    words = TextGenerator().words(40)
    halves_df = documents(spark, [" ".join(words[:20]), " ".join(words[20:])]).coalesce(
        1
    )
    assert leaks(halves_df, make_benchmark_df(spark, [" ".join(words)])) == []


def test_handles_edge_case_documents_and_items(spark):
    suffix = " ".join(make_edge_case_records()[3][1].split()[-30:])
    benchmark_df = make_benchmark_df(
        spark, [(1, suffix), (1, suffix), (2, None), (3, "?!"), (None, "İß, 42")]
    )
    edge_case_df = make_edge_case_documents(spark)
    assert [leak[:2] + leak[4:] for leak in leaks(edge_case_df, benchmark_df)] == [
        (3, 1, 0, 1),
        (7, None, 0, 1),
    ]
    assert rows(drop_contaminated(edge_case_df, benchmark_df)) == [
        row for row in rows(edge_case_df) if row[0] not in (3, 7)
    ]
    assert drop_contaminated(edge_case_df, make_benchmark_df(spark, [])).count() == 11
    assert leaks(documents(spark, []), benchmark_df) == []


def test_documents_are_not_shuffled(spark):
    assert "Exchange" not in get_final_plan(
        drop_contaminated(documents(spark, ["a b"]), make_benchmark_df(spark, ["a b"]))
    )
