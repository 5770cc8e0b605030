"""Near-duplicate detection by Hamming distance between SimHash fingerprints.

Each fingerprint is embedded as the popcounts of its 32 two-bit segments. Flipping a bit changes one count by one, so
the Manhattan distance between embeddings is a lower bound on the Hamming distance between fingerprints. A grid-based
range join finds all candidate pairs within the distance, and their fingerprints are then compared exactly.

Each grid has cells one unit wide along some axes and unbounded along the others. Points within distance ``d`` differ
on at most ``d`` axes. The axes are split into ``d + 3`` bundles and each combination of three bundles defines a grid,
so such points share a cell in at least one grid and neighbouring cells never need to be searched.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from claimtide.llm.arrays import lengths_to_offsets, find_run_offsets, expand_segments
from claimtide.llm.batches import content_hash, apply_text_udf
from claimtide.llm.simhash import fingerprint_segments
from claimtide.llm.words import normalize_whitespace, tokenize_whitespace
from claimtide.operators.joins import (
    broadcast_if_small,
    lookup_join,
    salted_join,
    compute_salt_counts,
)
from claimtide.operators.networks import find_connected_components
from claimtide.runtime.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

# Cells with more fingerprints than this are split into tiles, so that tile pairs can be compared in separate tasks.
TILE_SIZE = 1024

_HASH_SEED = 42
_SEGMENTS = 32
_BUNDLES_PER_GRID = 3
_LOW_BITS_MASK = 0x5555555555555555


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the signed SimHash of the full ``text`` from the XXH64 hashes of its shingles, including repeats.

    Words are split on ASCII whitespace, have A-Z lowercased, and are joined by single spaces. A text shorter than a
    shingle counts as one shingle. Null and blank texts have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        words = normalize_whitespace(tokenize_whitespace(texts))
        word_counts = np.diff(words.bounds)
        shingle_widths = np.clip(word_counts, 1, shingle_words)
        text_indices, positions = expand_segments(word_counts - shingle_widths + 1)
        first_words = words.bounds[text_indices] + positions
        spans = zip(
            words.starts[first_words].tolist(),
            words.ends[first_words + shingle_widths[text_indices] - 1].tolist(),
        )
        data = words.data.tobytes()
        hashes = np.array(
            [xxh64_intdigest(data[start:end], _HASH_SEED) for start, end in spans],
            np.uint64,
        )
        return pa.array(
            fingerprint_segments(
                hashes, lengths_to_offsets(word_counts - shingle_widths + 1)
            ).view(np.int64)
        )

    return apply_text_udf(compute_fingerprints, pa.int64())


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component is identified by its
    minimum ``doc_id``. Null and blank texts share fingerprint 0 and are therefore grouped together. Duplicate rows are
    preserved. Rows with a null ID are linked like any other, but ``component_id`` is null only if every ID in the
    component is null. Other columns are ignored.
    """
    grouped = _with_representatives(docs, shingle_words, max_distance)
    return grouped.select(
        "identity.doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the lowest ID in each group from :func:`near_duplicate_groups`, preserving all columns.

    Ties are broken by content hash.
    """
    grouped = _with_representatives(docs, shingle_words, max_distance)
    representatives = grouped.filter(F.col("identity") == F.col("keeper")).select(
        "identity"
    )
    rows = docs.select(_document_key(), F.struct("*").alias("row")).join(
        representatives, "identity", "left_semi"
    )
    duplicate_rank = F.row_number().over(
        Window.partitionBy("identity").orderBy(content_hash(docs, "row"))
    )
    return (
        rows.withColumn("repeat", duplicate_rank).filter("repeat = 1").select("row.*")
    )


def find_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return edges (``one``, ``other``) that connect distinct ``fingerprint`` values within ``max_distance``.

    Each task reduces its matches to a spanning forest, so it preserves the connected components and never emits more
    rows than it reads.
    """
    if not 0 <= max_distance <= _SEGMENTS - _BUNDLES_PER_GRID:
        raise ValueError(
            f"max_distance must be from 0 to {_SEGMENTS - _BUNDLES_PER_GRID}, not {max_distance}"
        )
    embedding = _segment_counts(F.col("fingerprint"))
    cells = [
        F.xxhash64(F.lit(mask), embedding.bitwiseAND(mask))
        for mask in _build_grid_masks(max_distance)
    ]
    cell_assignments = fingerprints.select(
        "fingerprint", F.explode(F.array(*cells)).alias("cell")
    )

    tile_counts = cell_assignments.groupBy("cell").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    skewed_cells = materialize(tile_counts.filter("tiles > 1"))
    tiled = cell_assignments.join(
        broadcast_if_small(skewed_cells, skewed_cells.count()), "cell", "left"
    ).fillna({"tiles": 1})
    tile_id = F.pmod(F.xxhash64("fingerprint"), F.col("tiles"))
    comparison_groups = tiled.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    ).select(
        F.xxhash64(
            "cell", F.least(tile_id, "partner"), F.greatest(tile_id, "partner")
        ).alias("meeting"),
        "fingerprint",
    )

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in _rebatch_by_group(batches):
            yield _find_spanning_edges(*columns, max_distance)

    sorted_groups = (
        comparison_groups.repartition("meeting")
        .sortWithinPartitions("meeting")
        .withColumn("counts", embedding)
    )
    return sorted_groups.mapInArrow(
        find_partition_edges, "one long, other long"
    ).distinct()


def _document_key() -> Column:
    """Build a composite key that distinguishes rows with null or duplicate IDs and sorts by ID, nulls last."""
    fields = F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text"))
    # Match the materialized type exactly, so joins need no cast and the next step can reuse their partitioning.
    return fields.cast("struct<nameless: boolean, doc_id: long, text: long>").alias(
        "identity"
    )


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``identity`` and ``fingerprint``, with its group's minimum identity as ``keeper``."""
    rows = materialize(
        docs.select(_document_key(), fingerprint(shingle_words).alias("fingerprint"))
    )
    fingerprints = materialize(
        rows.groupBy("fingerprint").agg(
            F.min("identity").alias("least"), F.count("*").alias("rows")
        )
    )
    components = find_connected_components(
        find_fingerprint_edges(fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    with_roots = fingerprints.join(components, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    representatives = lookup_join(
        with_roots,
        with_roots.groupBy("root").agg(F.min("least").alias("keeper")),
        "root",
    )
    salts = compute_salt_counts(fingerprints.select("fingerprint", "rows"))
    return salted_join(
        rows,
        representatives.select("fingerprint", "keeper"),
        "fingerprint",
        salts=salts,
        position=F.xxhash64("identity"),
    )


def _segment_counts(fingerprints: Column) -> Column:
    """Encode each segment's popcount in unary (00, 01, 11), so that differing bits sum to the Manhattan distance."""
    low = fingerprints.bitwiseAND(_LOW_BITS_MASK)
    high = F.shiftrightunsigned(fingerprints, 1).bitwiseAND(_LOW_BITS_MASK)
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _build_grid_masks(max_distance: int) -> list[int]:
    """Return a signed bitmask for each grid, selecting the axes along which its cells are one unit wide."""
    num_bundles = max_distance + _BUNDLES_PER_GRID
    bundles = [
        sum(0b11 << 2 * axis for axis in range(first_axis, _SEGMENTS, num_bundles))
        for first_axis in range(num_bundles)
    ]
    masks = [
        sum(grid_bundles) for grid_bundles in combinations(bundles, _BUNDLES_PER_GRID)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the columns of the sorted batches, rebatched so that no comparison group spans two batches."""
    carryover = np.empty((3, 0), np.int64)
    for batch in batches:
        columns = np.hstack(
            [carryover, [column.to_numpy() for column in batch.columns]]
        )
        last_group_start = np.searchsorted(columns[0], columns[0, -1])
        yield columns[:, :last_group_start]
        carryover = columns[:, last_group_start:]
    yield carryover


def _find_spanning_edges(
    group_ids: np.ndarray,
    fingerprints: np.ndarray,
    embeddings: np.ndarray,
    max_distance: int,
) -> pa.RecordBatch:
    """Compare rows pairwise within each group, and link each fingerprint to the minimum of its connected component."""
    unique_fingerprints, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(unique_fingerprints))
    group_offsets = find_run_offsets(group_ids)
    remaining_in_group = (
        np.repeat(group_offsets[1:], np.diff(group_offsets))
        - np.arange(len(group_ids))
        - 1
    )

    def filter_within_distance(
        values: np.ndarray, rows: np.ndarray, step: int
    ) -> np.ndarray:
        return rows[
            np.bitwise_count((values[rows] ^ values[rows + step]).view(np.uint64))
            <= max_distance
        ]

    rows = np.arange(len(group_ids))
    for step in range(1, remaining_in_group.max(initial=0) + 1):
        rows = rows[remaining_in_group[rows] >= step]
        matches = filter_within_distance(
            fingerprints, filter_within_distance(embeddings, rows, step), step
        )
        _union_sets(roots, node_ids[matches], node_ids[matches + step])
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        {
            "one": unique_fingerprints[non_roots],
            "other": unique_fingerprints[roots[non_roots]],
        }
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each node pair in place. On entry and exit, ``roots`` maps each node to its set's minimum."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
