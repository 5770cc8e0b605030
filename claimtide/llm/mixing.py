"""Weighted mixing of sources into output shards that each approximate a random sample of the full mix.

1. Each source's documents are put in a seeded random order, which repeats until the source's target is reached.
2. That stream is split into equal-length blocks, giving each source an exact block quota. A document belongs to the
   block in which it starts.
3. A binary tree over the shards splits the quotas: each node samples its left child's blocks from its own without
   replacement (a multivariate hypergeometric draw). This is equivalent to shuffling all blocks and distributing them
   evenly across shards, but needs no global shuffle or sort.
4. The tree assigns each shard a disjoint range of each source's draw indices. A keyed permutation maps those indices to
   blocks, and each shard shuffles its own documents.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimtide.llm.arrays import mix64, expand_segments
from claimtide.llm.batches import content_hash
from claimtide.operators.joins import broadcast_if_small
from claimtide.runtime.scratch import materialize

# Weights by source, or a function that returns them given the source names (sorted by code point, null last).
SourceWeights = (
    Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]
)

# NumPy's hypergeometric sampler requires fewer than a billion items, so larger mixes use longer blocks.
_MAX_BLOCKS = 900_000_000
_FEISTEL_ROUNDS = 4


@dataclass(frozen=True)
class MixPlan:
    """Document metadata and shard assignments for a mix, without the text.

    ``documents`` has each document's ``identity``, ``doc_id``, ``source`` and ``size``, with its source's
    ``source_size`` and ``target``. ``placements`` has one row per use of a document: its ``identity``, the
    ``epoch``, the number of ``words`` used, the ``shard``, and ``draw``, the sort key within the shard.
    """

    documents: DataFrame
    placements: DataFrame

    def usage(self) -> DataFrame:
        """Return ``documents`` with each one's total words ``taken`` (including repeats) and number of ``uses``."""
        usage_totals = self.placements.groupBy("identity").agg(
            F.sum("words").alias("taken"), F.count("*").alias("uses")
        )
        return (
            self.documents.join(usage_totals, "identity", "left")
            .fillna(0, ["taken", "uses"])
            .drop("identity")
        )


def plan_mix(
    docs: DataFrame,
    weights: SourceWeights,
    *,
    budget: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 2048,
    shard_blocks: int = 256,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``budget`` times the total word count across sources, using each document at most ``max_epochs`` times.

    Words are delimited by ASCII whitespace. Each source contributes its target, rounded to the nearest word; only the
    document that crosses the target is truncated. The result depends on the rows and ``seed``, not on partitioning.
    The driver holds only one row per source.

    Null is a valid source, and sources without a weight contribute nothing. Null and blank texts have size 0 and are
    never placed. Rows are deduplicated on ``doc_id``, ``source`` and ``text``, with null IDs comparing equal.
    Other columns are ignored.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast(
        "long"
    )
    doc_sizes = materialize(
        docs.select(
            _document_key(), "doc_id", "source", word_count.alias("size")
        ).distinct()
    )
    totals = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("size"), F.count("*").alias("documents"))
        .collect()
    )
    totals.sort(key=lambda row: (row.source is None, row.source))
    names = [row.source for row in totals]
    sizes = [row.size for row in totals]
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = compute_capped_targets(sizes, source_weights, budget, max_epochs)

    rounded_targets = np.array([round(target) for target in targets], np.int64)
    block_words = max(block_words, math.ceil(rounded_targets.sum() / _MAX_BLOCKS))
    source_plan = {
        "name": pa.array(names, pa.string()),
        "source_no": np.arange(len(names)),
        "source_size": np.array(sizes, np.int64),
        "target": np.array(targets, np.float64),
        "source_taken": rounded_targets,
        "buckets": np.array([math.isqrt(row.documents) for row in totals], np.int64),
    }
    sources = broadcast_if_small(
        docs.sparkSession.createDataFrame(pa.table(source_plan)), len(names)
    )
    documents = doc_sizes.join(sources, F.col("source").eqNullSafe(F.col("name")))

    doc_epochs = _explode_epochs(documents.filter("size > 0"), seed).withColumn(
        "block", F.expr(f"start div {block_words}")
    )
    blocks = assign_blocks_to_shards(
        docs.sparkSession, -(-rounded_targets // block_words), shard_blocks, seed
    )
    placements = doc_epochs.join(blocks.hint("merge"), ["source_no", "block"]).select(
        "identity",
        "epoch",
        "words",
        "size",
        "shard",
        F.xxhash64("identity", "epoch", F.lit(seed)).alias("draw"),
    )
    return MixPlan(
        documents.select(
            "identity", "doc_id", "source", "size", "source_size", "target"
        ),
        placements,
    )


def mixed_documents(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """Apply the mix planned for ``docs``, appending ``shard``, ``position`` (1-based), ``epoch`` and ``words``.

    Rows are partitioned by shard and sorted, ready to be written. The text that crosses a source's target is truncated
    at the target. Existing columns with any of the four names are replaced.
    """
    uses = F.collect_list(F.struct("epoch", "words", "size", "shard", "draw")).alias(
        "uses"
    )
    duplicate_rank = F.row_number().over(
        Window.partitionBy("identity").orderBy(content_hash(docs, "row"))
    )
    rows = (
        docs.select(_document_key(), F.struct("*").alias("row"))
        .join(mix.placements.groupBy("identity").agg(uses), "identity")
        .withColumn("repeat", duplicate_rank)
        .filter("repeat = 1")
        .select("row", F.inline("uses"))
        .withColumn(
            "position", F.row_number().over(Window.partitionBy("shard").orderBy("draw"))
        )
    )
    truncated_text = F.array_join(
        F.slice(F.split("row.text", r"(?<=\S)(?=\s)"), 1, F.col("words").cast("int")),
        "",
    )
    text = F.when(F.col("words") < F.col("size"), truncated_text).otherwise(
        F.col("row.text")
    )
    added_columns = ["shard", "position", "epoch", "words"]
    input_columns = [name for name in docs.columns if name.lower() not in added_columns]
    return rows.select(
        *(
            (text if name == "text" else F.col("row")[name]).alias(name)
            for name in input_columns
        ),
        *added_columns,
    )


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], budget: float, max_epochs: int
) -> list[Fraction]:
    """Allocate ``budget * sum(sizes)`` by weight, capping sources at ``max_epochs`` and redistributing the excess."""
    if any(weight < 0 for weight in weights):
        raise ValueError("A source's weight can't be negative.")
    nonzero_weights = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight
    }
    remaining_words = Fraction(budget) * sum(sizes)
    remaining_weight = sum(nonzero_weights.values())
    targets = [Fraction(0)] * len(sizes)
    for source in sorted(
        nonzero_weights, key=lambda source: sizes[source] / nonzero_weights[source]
    ):
        targets[source] = min(
            Fraction(max_epochs * sizes[source]),
            remaining_words * nonzero_weights[source] / remaining_weight,
        )
        remaining_words -= targets[source]
        remaining_weight -= nonzero_weights[source]
    return targets


def assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, shard_blocks: int, seed: int
) -> DataFrame:
    """Return the ``shard`` for each (``source_no``, ``block``). Each shard's blocks are computed independently."""
    num_shards = math.ceil(quotas.sum() / shard_blocks)

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            draw_offsets, counts = compute_shard_allocation(
                quotas, shard, num_shards, seed
            )
            source_indices, positions = expand_segments(counts)
            keys = mix64(mix64(source_indices.view(np.uint64)) + np.uint64(seed))
            blocks = permute(
                draw_offsets[source_indices] + positions, quotas[source_indices], keys
            )
            yield pa.record_batch(
                {
                    "source_no": source_indices,
                    "block": blocks,
                    "shard": np.full(len(source_indices), shard),
                }
            )

    return spark.range(num_shards).mapInArrow(
        assign_blocks, "source_no long, block long, shard long"
    )


def compute_shard_allocation(
    quotas: np.ndarray, shard: int, num_shards: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first draw index and the number of draws allocated to ``shard`` for each source.

    Each node's split is seeded by its shard range, so all shards under it compute the same split without coordination.
    """
    draw_offsets = np.zeros_like(quotas)
    counts = quotas
    low = 0
    high = num_shards
    while high - low > 1:
        middle = (low + high) // 2
        left_total = int(counts.sum()) * (middle - low) // (high - low)
        left_counts = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(counts, left_total)
        if shard < middle:
            counts, high = left_counts, middle
        else:
            draw_offsets = draw_offsets + left_counts
            counts = counts - left_counts
            low = middle
    return draw_offsets, counts


def permute(values: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each value through the pseudorandom permutation of ``range(size)`` determined by its key.

    Uses a Feistel network over the next power of four, with cycle walking for results that fall out of range.
    """
    permuted = values.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = np.ceil(np.log2(sizes) / 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = permuted[pending] >> bits
        right = permuted[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                mix64(keys[pending] + right * _FEISTEL_ROUNDS + round_index) & mask
            )
        permuted[pending] = (left << bits) | right
        pending = pending[permuted[pending] >= sizes[pending]]
    return permuted.view(np.int64)


def _document_key() -> Column:
    """Build a composite key that distinguishes documents even when IDs are null or duplicated."""
    fields = F.struct("doc_id", "source", F.xxhash64("text"))
    # Match the materialized type exactly, so joins need no cast and the next step can reuse their partitioning.
    return fields.cast("struct<doc_id: long, source: string, text: long>").alias(
        "identity"
    )


def _explode_epochs(documents: DataFrame, seed: int) -> DataFrame:
    """Return one row per ``epoch`` in which a document is used, with its stream offset (``start``) and ``words`` used.

    The running total is computed within buckets and then across them, so a source with n documents never has more than
    about sqrt(n) rows in one window partition.
    """
    bucket = F.pmod(F.xxhash64("identity", F.lit(seed)), F.col("buckets"))
    bucketed = documents.withColumn("bucket", bucket)

    def sum_preceding_words(window: Window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("size")

    bucket_sizes = bucketed.groupBy("source_no", "bucket").agg(
        F.sum("size").alias("size")
    )
    bucket_start = sum_preceding_words(
        Window.partitionBy("source_no").orderBy("bucket")
    ).alias("bucket_start")
    bucket_window = Window.partitionBy("source_no", "bucket").orderBy(
        F.xxhash64(F.lit(seed), "identity"), "identity"
    )
    with_bucket_start = bucketed.join(
        bucket_sizes.select("source_no", "bucket", bucket_start),
        ["source_no", "bucket"],
    )
    return (
        with_bucket_start.withColumn(
            "offset", F.col("bucket_start") + sum_preceding_words(bucket_window)
        )
        .filter("offset < source_taken")
        .withColumn(
            "epoch",
            F.explode(
                F.sequence(
                    F.lit(0), F.expr("(source_taken - 1 - offset) div source_size")
                )
            ),
        )
        .withColumn("start", F.col("offset") + F.col("epoch") * F.col("source_size"))
        .withColumn("words", F.least("size", F.col("source_taken") - F.col("start")))
    )
