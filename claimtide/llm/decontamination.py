"""Detect documents contaminated with items from an evaluation benchmark.

Item-length windows slide over every document one word at a time. Each window's SimHash is looked up in a multi-index
of the item fingerprints (Norouzi, Punjani and Fleet, 2012), and each candidate is verified by the exact weighted
Jaccard similarity of the shingles. Shingles are weighted by word length, so sequences of short, common words
contribute least. Case and punctuation are ignored.

Similar texts can have fingerprints outside any practical Hamming radius. Prefix filtering recovers these: a window
that meets the threshold must contain one of the item's signature shingles. Results therefore depend only on similarity.

The index is sent to the executors, so documents are never shuffled. A window's similarity is bounded by the fraction of
its weight found anywhere in the benchmark. This bound prunes windows before fingerprinting without affecting results.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtide.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    expand_segments,
)
from claimtide.llm.batches import CHUNK_BYTES, apply_text_udf, sanitize_text
from claimtide.llm.simhash import bit_votes, votes_to_fingerprints, fingerprint_segments
from claimtide.llm.words import Words, tokenize_alphanumeric, shingle_hashes
from claimtide.operators.joins import lookup_join
from claimtide.runtime.scratch import materialize

LEAKS_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "start_word": pa.int64(),
            "end_word": pa.int64(),
            "distance": pa.int32(),
            "similarity": pa.float64(),
        }
    )
)

# Bytes of benchmark text per index. The resulting index takes tens of megabytes.
INDEX_BYTES = 8 << 20

_FINGERPRINT_BLOCKS = 8
_MAX_WORD_WEIGHT = 16
_WINDOW_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a window to an item. ``radius`` affects only which lookup finds a match, not the result."""

    shingle_words: int = 5
    radius: int = 15
    min_similarity: float = 0.8


def with_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Add a ``leaks`` array column with the best window for each matched item in ``benchmark_df``.

    ``benchmark_df`` needs ``item_id`` and ``text`` columns. Leaks are sorted by item and hold the window's word range
    (0-based, end exclusive), Hamming ``distance`` and ``similarity``; ties go to the earliest window. An item shorter
    than a shingle must occur in full, and a document shorter than an item is treated as one window. Texts and items
    that are null or have no words never match, and items are deduplicated. Each row is evaluated independently on its
    full ``text``. Other columns are preserved, including nulls; an existing ``leaks`` column is replaced. A benchmark
    larger than ``index_bytes`` is split into shards of about that size, each indexed separately.
    """
    return _scan(docs_df, benchmark_df, config, index_bytes).select(
        *(
            F.col("row")[name].alias(name)
            for name in docs_df.columns
            if name.lower() != "leaks"
        ),
        "leaks"
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Drop the rows of ``docs_df`` in which :func:`with_leaks` finds a leak. Remaining rows are unchanged."""
    return (
        _scan(docs_df, benchmark_df, config, index_bytes)
        .where(F.size("leaks") == 0)
        .select("row.*")
    )


class BenchmarkIndex:
    """Index of benchmark items with at least ``width`` words, keyed by shingle count and fingerprint.

    Fingerprints within the radius differ by at most ``radius // 8`` bits in at least one of their eight blocks. Each
    item is indexed under every such variant of each block, so eight lookups find all items within the radius.
    """

    def __init__(self, items: pa.RecordBatch, width: int, config: MatchConfig):
        self._ids = items["item_id"].to_pylist()
        self._width = width
        self._matching = config
        words = tokenize_alphanumeric(items["text"])
        is_full_shingle = words.words_left() >= width
        self._shingles = shingle_hashes(words.hashes(), width)[is_full_shingle]
        self._weights = _shingle_weights(words, np.flatnonzero(is_full_shingle), width)
        sizes = np.diff(words.bounds) - width + 1
        self._bounds = lengths_to_offsets(sizes)
        self._sizes = np.unique(sizes)
        self._known = pd.Index(np.unique(self._shingles))
        self._fingerprints = fingerprint_segments(
            self._shingles, self._bounds, self._weights
        )

        flip_counts = range(config.radius // _FINGERPRINT_BLOCKS + 1)
        flip_masks = [
            sum(1 << bit for bit in bits)
            for count in flip_counts
            for bits in combinations(range(8), count)
        ]
        keys = (
            _block_keys(self._fingerprints, sizes[:, None])[:, :, None]
            ^ np.array(flip_masks)
        ).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._filed = (order // (_FINGERPRINT_BLOCKS * len(flip_masks))).astype(
            np.int32
        )

        # Prefix filter: an item's signature is its rarest shingles, with more total weight than a match can be missing.
        item_idx = offsets_to_segment_ids(self._bounds)
        shingle_ids = self._known.get_indexer(self._shingles)
        order = np.lexsort((np.bincount(shingle_ids)[shingle_ids], item_idx))
        cum_weights = lengths_to_offsets(self._weights[order])
        max_missing_weight = np.ceil(
            (1 - config.min_similarity) * np.diff(cum_weights[self._bounds])
        )
        prefix = order[
            cum_weights[:-1] - cum_weights[self._bounds[item_idx]]
            <= max_missing_weight[item_idx]
        ]
        prefix = prefix[
            np.unique(
                shingle_ids[prefix] * len(sizes) + item_idx[prefix], return_index=True
            )[1]
        ]
        self._telltales = self._shingles[prefix]
        self._told = item_idx[prefix].astype(np.int32)

    def within_radius(
        self, fingerprints: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query index, item index, distance) arrays for items of ``size`` shingles within the radius."""
        keys = _block_keys(fingerprints, size).ravel()
        bucket_starts = np.searchsorted(self._keys, keys)
        probe_idx, offsets = expand_segments(
            np.searchsorted(self._keys, keys, "right") - bucket_starts
        )
        query_idx = probe_idx // _FINGERPRINT_BLOCKS
        item_idx = self._filed[bucket_starts[probe_idx] + offsets]
        distance = np.bitwise_count(
            fingerprints[query_idx] ^ self._fingerprints[item_idx]
        )
        matches = np.flatnonzero(distance <= self._matching.radius)
        matches = matches[
            np.unique(
                query_idx[matches] * len(self._ids) + item_idx[matches],
                return_index=True,
            )[1]
        ]
        return query_idx[matches], item_idx[matches], distance[matches]

    def leaks(self, words: Words, hashes: np.ndarray) -> Iterator[tuple[int, tuple]]:
        """Yield the document index and best window (a ``LEAKS_TYPE`` element) for each matching document-item pair."""
        shingles = shingle_hashes(hashes, self._width)
        indexed = (self._known.get_indexer(shingles) >= 0) & (
            words.words_left() >= self._width
        )
        starts = _expand_positions(
            np.flatnonzero(indexed) - self._sizes[-1] + 1, self._sizes[-1], len(indexed)
        )
        best_matches: dict[tuple[int, int], tuple] = {}
        for offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
            windows = self._candidates(
                words, shingles, indexed, starts[offset : offset + _WINDOW_BATCH_SIZE]
            )
            for doc_idx, item_idx, start, end, distance in windows:
                best_similarity = (
                    best_matches[doc_idx, item_idx][-1]
                    if (doc_idx, item_idx) in best_matches
                    else 0.0
                )
                if best_similarity == 1:
                    continue
                weights = _shingle_weights(words, np.arange(start, end), self._width)
                similarity = self._similarity(item_idx, shingles[start:end], weights)
                if (
                    similarity >= self._matching.min_similarity
                    and similarity > best_similarity
                ):
                    start_word = start - words.bounds[doc_idx]
                    end_word = end - words.bounds[doc_idx] + self._width - 1
                    best_matches[doc_idx, item_idx] = (
                        self._ids[item_idx],
                        start_word,
                        end_word,
                        distance,
                        similarity,
                    )
        return ((doc_idx, leak) for (doc_idx, _), leak in best_matches.items())

    def _candidates(
        self,
        words: Words,
        shingles: np.ndarray,
        indexed: np.ndarray,
        starts: np.ndarray,
    ) -> Iterator[list]:
        """Yield [document index, item index, start shingle, end shingle, distance] for candidates at ``starts``."""
        doc_idx = np.searchsorted(words.bounds, starts, "right") - 1
        remaining = words.bounds[doc_idx + 1] - self._width + 1 - starts
        is_doc_start = (starts == words.bounds[doc_idx]) & (remaining > 0)

        # Build prefix sums over the shingles covered by any window, so each window total takes one subtraction.
        covered = _expand_positions(starts, self._sizes[-1], len(shingles))
        weights = _shingle_weights(words, covered, self._width)
        cum_weights = lengths_to_offsets(weights)
        cum_hit_weights = lengths_to_offsets(weights * indexed[covered])
        cum_votes = np.zeros((len(covered) + 1, 64), np.int32)
        np.cumsum(
            bit_votes(shingles[covered]) * weights[:, None].astype(np.int32),
            axis=0,
            out=cum_votes[1:],
        )
        window_offsets = np.searchsorted(covered, starts)
        signature_hits = self._telltales_in(shingles[covered])

        for size in self._sizes.tolist():
            idx = np.flatnonzero((remaining >= size) | is_doc_start)
            low = window_offsets[idx]
            high = window_offsets[idx] + np.minimum(remaining[idx], size)
            upper_bound = (cum_hit_weights[high] - cum_hit_weights[low]) / (
                cum_weights[high] - cum_weights[low]
            )
            can_match = upper_bound >= self._matching.min_similarity
            idx = idx[can_match]
            low = low[can_match]
            high = high[can_match]
            if not len(idx):
                continue
            fingerprints = votes_to_fingerprints(cum_votes[high] - cum_votes[low])
            simhash_pairs = self.within_radius(fingerprints, size)
            pairs = np.hstack(
                [
                    simhash_pairs,
                    self._beyond_radius(fingerprints, size, low, high, signature_hits),
                ]
            )
            window_idx, item_idx, distance = pairs[
                :, np.argsort(pairs[0], kind="stable")
            ]
            idx = idx[window_idx]
            length = (high - low)[window_idx]
            yield from np.column_stack(
                [doc_idx[idx], item_idx, starts[idx], starts[idx] + length, distance]
            ).tolist()

    def _telltales_in(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the item index and position of each signature shingle in ``shingles``, sorted by (item, position)."""
        bucket_starts = np.searchsorted(self._telltales, shingles)
        positions, offsets = expand_segments(
            np.searchsorted(self._telltales, shingles, "right") - bucket_starts
        )
        items = self._told[bucket_starts[positions] + offsets]
        order = np.argsort(items, kind="stable")
        return items[order], positions[order]

    def _beyond_radius(
        self,
        fingerprints: np.ndarray,
        size: int,
        low: np.ndarray,
        high: np.ndarray,
        signature_hits: tuple,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the pairs missed by :meth:`within_radius` whose window ``low:high`` contains a signature shingle."""
        items, positions = signature_hits
        is_same_size = self._bounds[items + 1] - self._bounds[items] == size
        items = items[is_same_size]
        positions = positions[is_same_size]
        # Avoid duplicate pairs by using only an item's first signature hit in each window.
        prev_positions = np.where(
            np.diff(items, prepend=-1) == 0, np.roll(positions, 1), -1
        )
        first_window = np.searchsorted(
            low, np.maximum(positions - size, prev_positions), "right"
        )
        hit_idx, offsets = expand_segments(
            np.searchsorted(low, positions, "right") - first_window
        )
        window_idx = first_window[hit_idx] + offsets
        item_idx = items[hit_idx]
        distance = np.bitwise_count(
            fingerprints[window_idx] ^ self._fingerprints[item_idx]
        )
        is_candidate = (positions[hit_idx] < high[window_idx]) & (
            distance > self._matching.radius
        )
        return window_idx[is_candidate], item_idx[is_candidate], distance[is_candidate]

    def _similarity(
        self, item_idx: int, shingles: np.ndarray, weights: np.ndarray
    ) -> float:
        item_slice = slice(self._bounds[item_idx], self._bounds[item_idx + 1])
        window_weights = _sum_weights_by_shingle(shingles, weights)
        item_weights = _sum_weights_by_shingle(
            self._shingles[item_slice], self._weights[item_slice]
        )
        return (window_weights & item_weights).total() / (
            window_weights | item_weights
        ).total()


def _scan(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig, index_bytes: int
) -> DataFrame:
    """Return each row of ``docs_df`` as a ``row`` struct with its ``leaks``.

    A task holds one shard's index at a time. Each extra shard takes a separate pass, whose small result is joined back.
    """
    items_df = benchmark_df.select(
        F.col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    num_shards = math.ceil(
        (items_df.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / index_bytes
    )

    def match_shard(i: int) -> Column:
        return _find_leaks(
            items_df.where(
                F.pmod(F.xxhash64("item_id", "text"), num_shards) == i
            ).toArrow(),
            config,
        )

    df, leaks = docs_df.select(
        F.struct("*").alias("row"), "text", F.md5("text").alias("digest")
    ), match_shard(0)
    if num_shards > 1:
        dfs = [
            materialize(df.select("digest", F.explode(match_shard(i)).alias("leak")))
            for i in range(1, num_shards)
        ]
        leaks_df = (
            reduce(DataFrame.union, dfs)
            .groupBy("digest")
            .agg(F.collect_set("leak").alias("further"))
        )
        df, leaks = lookup_join(df, leaks_df, "digest", "left"), F.concat(
            leaks, F.coalesce("further", F.array())
        )
    return df.select("row", F.sort_array(leaks).alias("leaks"))


def _find_leaks(items: pa.Table, config: MatchConfig) -> Column:
    indexes = []
    for batch in items.combine_chunks().to_batches():
        widths = np.minimum(
            np.diff(tokenize_alphanumeric(batch["text"]).bounds), config.shingle_words
        )
        indexes += [
            BenchmarkIndex(batch.filter(widths == width), width, config)
            for width in set(widths.tolist()) - {0}
        ]

    def search_indexes(texts: pa.Array) -> pa.Array:
        words = tokenize_alphanumeric(texts)
        hashes = words.hashes()
        leaks: list[list[tuple]] = [[] for _ in range(len(texts))]
        for index in indexes:
            for doc_idx, leak in index.leaks(words, hashes):
                leaks[doc_idx].append(leak)
        return pa.array(leaks, LEAKS_TYPE)

    return apply_text_udf(search_indexes, LEAKS_TYPE, 2 * CHUNK_BYTES)


def _block_keys(fingerprints: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    """Build eight lookup keys per fingerprint, each encoding the shingle count, block index and block bits."""
    blocks = fingerprints.astype("<u8").view(np.uint8).reshape(-1, _FINGERPRINT_BLOCKS)
    return (sizes * _FINGERPRINT_BLOCKS + np.arange(_FINGERPRINT_BLOCKS)) * 256 + blocks


def _expand_positions(starts: np.ndarray, length: int, limit: int) -> np.ndarray:
    """Return the union of the ranges ``[start, start + length)`` within ``[0, limit)``. ``starts`` must be sorted."""
    start_idx, offsets = expand_segments(
        np.minimum(np.diff(starts, append=limit + length), length)
    )
    positions = starts[start_idx] + offsets
    return positions[(positions >= 0) & (positions < limit)]


def _shingle_weights(words: Words, starts: np.ndarray, width: int) -> np.ndarray:
    word_idx = np.minimum(starts[:, None] + np.arange(width), len(words.starts) - 1)
    return np.minimum(
        words.ends[word_idx] - words.starts[word_idx], _MAX_WORD_WEIGHT
    ).sum(axis=1)


def _sum_weights_by_shingle(shingles: np.ndarray, weights: np.ndarray) -> Counter:
    totals: Counter = Counter()
    for shingle, weight in zip(shingles.tolist(), weights.tolist()):
        totals[shingle] += weight
    return totals
