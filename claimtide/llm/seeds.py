"""Seeds: hashes of word shingles, used as join keys to find texts that share a passage.

Each occurrence of a seed is joined to the seed's first occurrence in the corpus, so a passage that appears in n
documents produces n matches instead of n^2 pairs.
"""

from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimtide.llm.arrays import (
    find_run_offsets,
    offsets_to_segment_ids,
    mix64,
    expand_segments,
)
from claimtide.llm.batches import to_list_array, to_struct_array
from claimtide.llm.words import shingle_hashes, tokenize_whitespace

SEEDS_SCHEMA = "seed long, doc_id long, start int, repeated boolean, repeats array<struct<doc_id: long, start: int>>"
PACKED_SEEDS_SCHEMA = "bucket long, seeds binary"

# Within a bucket, a seed is identified by four bytes of its hash.
_PACKED_SEED_DTYPE = np.dtype(
    [("seed", "<u4"), ("doc_id", "<i8"), ("start", "<i4"), ("asks", "?")]
)

# Parallel arrays of seed hashes, document ids and starting word positions.
Occurrences = tuple[np.ndarray, np.ndarray, np.ndarray]


def extract_minimizers(
    docs: pa.RecordBatch, shingle_size: int, window_size: int
) -> Occurrences:
    """Select the minimum-hash shingle in each window of ``window_size`` shingles (Schleimer et al., 2003)."""
    words = tokenize_whitespace(docs["text"])
    hashes = shingle_hashes(words.hashes(), shingle_size)
    words_left = words.words_left()
    # Shingles that cross a text boundary get the lowest rank, 0, so a window containing one selects nothing.
    ranks = np.where(words_left >= shingle_size, hashes.astype(np.uint32) | 1, 0)
    window_min = ranks.copy()
    for step in range(1, window_size):
        np.minimum(window_min[:-step], ranks[step:], out=window_min[:-step])
    max_window_min = window_min.copy()
    for step in range(1, window_size):
        np.maximum(max_window_min[step:], window_min[:-step], out=max_window_min[step:])
    positions = np.flatnonzero((ranks == max_window_min) & (ranks > 0))

    # In a long run of one repeated word, all shingles tie for the minimum; keep the first, the last and one per window.
    is_inside_run = (hashes[positions] == hashes[positions - 1]) & (
        hashes[positions] == hashes[positions + 1 - len(hashes)]
    )
    positions = positions[~is_inside_run | (words_left[positions] % window_size == 0)]
    text_idx = np.searchsorted(words.bounds, positions, "right") - 1
    return (
        hashes[positions],
        docs["doc_id"].to_numpy()[text_idx],
        positions - words.bounds[text_idx],
    )


def build_paired_seeds(
    batch: pa.RecordBatch, window_size: int, max_drift: int
) -> Occurrences:
    """Build composite seeds from pairs that start under ``window_size`` words apart but didn't first occur together.

    Only seeds that first occur in another document are paired. Fragments of a passage contain its seeds but not these
    pairs, so the pairs identify the first document that contains the full passage.

    ``matches`` holds ordered, flattened (start, source id, source start) triples. Two seeds occur together if they
    have the same source and their distance there is within ``max_drift`` words of their distance here.
    """
    row_idx, _ = expand_segments(batch["matches"].value_lengths().to_numpy() // 3)
    doc_ids = batch["doc_id"].to_numpy()[row_idx]
    triples = batch["matches"].flatten().to_numpy().reshape(-1, 3)
    is_cross_document = triples[:, 1] != doc_ids
    doc_ids, (starts, source_ids, source_starts) = (
        doc_ids[is_cross_document],
        triples[is_cross_document].T,
    )
    shifts = source_starts - starts

    left, pairs = np.arange(len(doc_ids)), []
    for step in range(1, window_size):
        left = left[left + step < len(doc_ids)]
        left = left[
            (doc_ids[left + step] == doc_ids[left])
            & (starts[left + step] - starts[left] < window_size)
        ]
        is_unaligned = (source_ids[left + step] != source_ids[left]) | (
            np.abs(shifts[left + step] - shifts[left]) > max_drift
        )
        pairs.append([left[is_unaligned], left[is_unaligned] + step])
    left, right = np.hstack(pairs)
    # Identify each seed by its first occurrence.
    seed_keys = mix64(
        mix64(source_ids.astype(np.uint64)) + source_starts.astype(np.uint64)
    )
    return mix64(seed_keys[left]) + seed_keys[right], doc_ids[left], starts[left]


def build_seed_batch(occurrences: Iterable[Occurrences]) -> pa.RecordBatch:
    """Build one ``SEEDS_SCHEMA`` row per distinct seed, with its first occurrence in the batch and its ``repeats``."""
    seeds, doc_ids, starts = map(np.concatenate, zip(*occurrences))
    order = np.lexsort((doc_ids, seeds))
    starts = starts.astype(np.int32)
    offsets = find_run_offsets(seeds[order])
    first_idx = order[offsets[:-1]]
    repeat_idx = np.delete(order, offsets[:-1])
    repeats = to_list_array(
        offsets - np.arange(len(offsets)),
        to_struct_array(doc_id=doc_ids[repeat_idx], start=starts[repeat_idx]),
    )
    columns = [
        seeds[first_idx].view(np.int64),
        doc_ids[first_idx],
        starts[first_idx],
        np.diff(offsets) > 1,
        repeats,
    ]
    return pa.record_batch(columns, ["seed", "doc_id", "start", "repeated", "repeats"])


def find_first_occurrences(seeds: DataFrame) -> DataFrame:
    """Map each (``doc_id``, ``start``) of a repeated seed to its first occurrence (``source_id``, ``source_start``).

    To limit skew, only one occurrence per batch enters the window, and its repeats are joined back on a key that
    includes its document. Even a seed shared by all documents sends at most one row per batch to a single task.
    """
    seed_window = Window.partitionBy("seed").orderBy("doc_id", "start")
    running_window = seed_window.rowsBetween(Window.unboundedPreceding, 0)
    first_per_batch = seeds.drop("repeats").withColumns(
        {
            "source_id": F.first("doc_id").over(running_window),
            "source_start": F.first("start").over(running_window),
            "has_next": F.lead("start").over(seed_window).isNotNull(),
        }
    )
    repeats = seeds.filter("repeated").select("seed", "doc_id", "repeats")
    occurrences = F.concat(
        F.array(F.struct("doc_id", "start")), F.coalesce("repeats", F.array())
    )
    return (
        first_per_batch.filter("repeated or has_next or doc_id != source_id")
        .join(repeats, ["seed", "doc_id"], "left")
        .select(F.inline(occurrences), "source_id", "source_start")
    )


def pack_seeds(
    occurrences: Occurrences, is_query: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Pack seeds into one ``PACKED_SEEDS_SCHEMA`` row per bucket, for when one row per seed is too expensive.

    Sources are only looked up for seeds flagged in ``is_query``, which is stored in the ``asks`` field.
    """
    hashes, doc_ids, starts = occurrences
    bucket_ids = ((hashes >> 32) % num_buckets).astype(np.min_scalar_type(num_buckets))
    seeds = np.empty(len(hashes), _PACKED_SEED_DTYPE)
    order = np.argsort(bucket_ids, kind="stable")
    for name, values in zip(
        _PACKED_SEED_DTYPE.names, (hashes, doc_ids, starts, is_query)
    ):
        seeds[name] = values[order]
    # Transpose the bytes (all first bytes, then all second bytes, and so on) so that ids and starts compress well.
    data = seeds.view(np.uint8).reshape(-1, _PACKED_SEED_DTYPE.itemsize)
    offsets = find_run_offsets(bucket_ids[order])
    compressor = zstandard.ZstdCompressor(1)
    blobs = [
        compressor.compress(data[start:end].T.tobytes())
        for start, end in pairwise(offsets)
    ]
    distinct_buckets = bucket_ids[order[offsets[:-1]]].astype(np.int64)
    return pa.record_batch(
        {"bucket": distinct_buckets, "seeds": pa.array(blobs, pa.binary())}
    )


def find_cross_document_seeds(packed_seeds: DataFrame) -> DataFrame:
    """Like :func:`find_first_occurrences`, but for packed query seeds that first occur in another document."""

    def match_bucket(bucket: pa.Table) -> pa.Table:
        chunks = (
            np.frombuffer(zstandard.decompress(blob), np.uint8)
            for blob in bucket["seeds"].to_pylist()
        )
        seeds = np.frombuffer(
            b"".join(
                chunk.reshape(_PACKED_SEED_DTYPE.itemsize, -1).T.tobytes()
                for chunk in chunks
            ),
            _PACKED_SEED_DTYPE,
        )
        keys = np.sort(
            seeds["seed"].astype(np.uint64) << 32
            | np.arange(len(seeds), dtype=np.uint64)
        )
        counts = np.diff(find_run_offsets(keys >> 32))
        repeated_idx = keys[np.repeat(counts > 1, counts)].astype(np.uint32)
        hashes, doc_ids, starts, is_query = (
            seeds[name][repeated_idx] for name in _PACKED_SEED_DTYPE.names
        )
        order = np.lexsort((starts, doc_ids, hashes))
        offsets = find_run_offsets(hashes)
        source_idx = order[offsets[offsets_to_segment_ids(offsets)]]
        is_match = is_query[order] & (doc_ids[order] != doc_ids[source_idx])
        query_idx = order[is_match]
        source_idx = source_idx[is_match]
        columns = [
            doc_ids[query_idx],
            starts[query_idx],
            doc_ids[source_idx],
            starts[source_idx],
        ]
        return pa.table(columns, ["doc_id", "start", "source_id", "source_start"])

    return packed_seeds.groupBy("bucket").applyInArrow(
        match_bucket, "doc_id long, start int, source_id long, source_start int"
    )
