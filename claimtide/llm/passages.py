"""Find and remove long passages that are exact or near duplicates of text in an earlier document.

1. Match each document's short seeds to the sources where they first occur (:mod:`claimtide.llm.seeds`). Nearby seeds
   that match different locations, which may be only fragments, are paired to find the first source containing both.
2. Chain each document's matches per source (:mod:`claimtide.llm.chaining`).
3. Fetch the source excerpt around each chain and align it with the document.
4. Where all seeds recur but some text would be retained, also use every shingle of the minimum passage length as a
   seed. After this, no such shingle of the input texts remains in two documents.
5. Closely spaced edits can break all seeds from step 1, so search the retained text with a seed at every word, short
   enough that every passage shares some with its source, and align around each match.

Words are compared by two bytes of their hash, so one changed word in 65,536 collides and is treated as unchanged.
"""

import math
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from claimtide.llm.arrays import lengths_to_offsets, mix64, expand_segments
from claimtide.llm.batches import (
    chunk_slices,
    iter_chunks,
    apply_text_udf,
    python_values,
    sanitize_text,
)
from claimtide.llm.chaining import (
    TOLERANCE,
    Anchor,
    align,
    build_anchors,
    build_chains,
    could_align,
    find_longest_alignment,
)
from claimtide.llm.seeds import (
    PACKED_SEEDS_SCHEMA,
    SEEDS_SCHEMA,
    Occurrences,
    find_cross_document_seeds,
    find_first_occurrences,
    extract_minimizers,
    pack_seeds,
    build_seed_batch,
    build_paired_seeds,
)
from claimtide.llm.words import shingle_hashes, tokenize_whitespace, encode_texts
from claimtide.operators.joins import compute_salt_counts
from claimtide.runtime.scratch import materialize, materialized

_ID = pa.int64()
_PLACE = pa.int32()
_PLACES = pa.list_(pa.int32())
_WORD_CODE_DTYPE = np.dtype("<u2")

PASSAGE_TYPE = pa.struct(
    {
        "start_word": _PLACE,
        "end_word": _PLACE,
        "source_id": _ID,
        "source_start_word": _PLACE,
        "source_end_word": _PLACE,
        "similarity": pa.float64(),
    }
)

# low and high bound the source excerpt that a chain needs. A recurring span is a (start, end) pair of word offsets.
_CHAIN_TYPE = pa.struct(
    {
        "source_id": _ID,
        "low": _PLACE,
        "high": _PLACE,
        "starts": _PLACES,
        "source_starts": _PLACES,
    }
)
_GROUPED_FIELDS = {"doc_id": _ID, "chains": pa.list_(_CHAIN_TYPE)}
_CHAINED_FIELDS = _GROUPED_FIELDS | {"recurring": pa.list_(_PLACES)}
_RESULT_FIELDS = {"doc_id": _ID, "checksum": _ID, "passages": pa.list_(PASSAGE_TYPE)}
_ALIGNED_FIELDS = _RESULT_FIELDS | {
    "staying": pa.list_(pa.struct({"start": _PLACE, "words": pa.binary()}))
}
_CLEANED_TEXT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "removed_words": pa.int64(),
        "passages": pa.list_(PASSAGE_TYPE),
    }
)

# Excerpt bounds are rounded to multiples of this, so that documents quoting the same passage share one excerpt.
_EXCERPT_BLOCK_WORDS = 32

# A source referenced by more chains than this is a hot key and is salted across several tasks.
_HOT_CHAINS = 10_000

# Number of documents converted to Python objects at a time.
_ROW_BATCH_SIZE = 256

# Bytes of text per bucket of dense seeds, which yields about a million seeds.
_BUCKET_BYTES = 6 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds and seeding parameters for detecting repeated passages.

    A seed is ``seed_words`` long, and one starts in every window of ``spacing`` words. Shared seeds are chained when
    they are less than a passage length apart and cover twice the seed length. Passages that these seeds miss are
    left to dense seeds, whose length is derived from ``min_words`` and ``min_similarity``.
    """

    min_words: int = 50
    min_similarity: float = 0.8
    seed_words: int = 8
    spacing: int = 12

    def __post_init__(self):
        if self.min_words < 2 * (self.seed_words + self.spacing - 1):
            raise ValueError(
                "Passages as short as min_words need shorter seeds or a smaller spacing."
            )

    @property
    def dense_words(self) -> int:
        """The maximum seed length at which every passage is guaranteed to share a seed with its source."""
        return next(
            (
                width
                for width in range(self.seed_words, 1, -1)
                if self.unchanged_runs(width) > 0
            ),
            1,
        )

    def unchanged_share(self, width: int) -> float:
        """Return the minimum fraction of ``width``-word shingles left intact, given that an edit breaks at most ``width``."""
        return 1 - width * (1 - self.min_similarity)

    def unchanged_runs(self, width: int) -> int:
        """Return the minimum number of ``width``-word shingles a passage shares with its source (Jokinen and Ukkonen, 1991)."""
        return (
            math.ceil(self.min_words * self.unchanged_share(width) - TOLERANCE)
            - width
            + 1
        )


def find_repeated_passages(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per passage that also occurs in a document with a smaller id.

    The columns are ``doc_id``, ``checksum`` and the fields of ``PASSAGE_TYPE``. Word ranges are zero-based and
    end-exclusive; ``similarity`` is one minus the edits per word. Text is split on ASCII whitespace, and the case of A-Z
    is ignored. Repeats within a document, null or empty texts and rows with a null id are ignored. Rows that share an
    id are distinguished by the checksum of their words.
    """
    valid_df = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), "text"
    )
    encoded_df = valid_df.select(
        "doc_id", apply_text_udf(_codes, pa.binary()).alias("words")
    )
    buckets = math.ceil(
        (valid_df.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / _BUCKET_BYTES
    )
    with _eager_shuffle_cleanup(docs.sparkSession), materialized(encoded_df) as words:
        near_exact_df, leads = _find_near_exact_copies(valid_df, words, matching)
        result_df = _with_edited_copies(near_exact_df, leads, words, buckets, matching)
    return result_df.select("doc_id", "checksum", F.inline("passages")).distinct()


def remove_repeated_passages(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``removed_words`` and ``passages`` for every row of ``docs``.

    Passages from :func:`find_repeated_passages` are removed, each word with its trailing whitespace, so a passage is
    kept in the document with the smallest id. Rows without a passage, including null and empty texts, are unchanged,
    and duplicate rows get the same result. Other columns are ignored. Words made adjacent by a removal aren't rescanned.
    """
    passages_df = _collect_passages(find_repeated_passages(docs, matching), "found")

    @F.arrow_udf(from_arrow_type(_CLEANED_TEXT_TYPE))
    def strip_passages_udf(texts: pa.Array, passages: pa.Array) -> pa.Array:
        chunks = [
            _strip_passages(texts[rows], passages[rows]) for rows in chunk_slices(texts)
        ]
        return pa.chunked_array(chunks, _CLEANED_TEXT_TYPE).combine_chunks()

    affected_text = sanitize_text(F.when(F.col("found").isNotNull(), F.col("text")))
    cleaned_df = (
        docs.select("doc_id", "text")
        .join(passages_df, "doc_id", "left")
        .withColumn("cut", strip_passages_udf(affected_text, "found"))
    )
    return cleaned_df.select(
        "doc_id",
        F.coalesce("cut.text", "text").alias("text"),
        F.coalesce("cut.removed_words", F.lit(0)).alias("removed_words"),
        F.coalesce("cut.passages", F.array()).alias("passages"),
    )


# DataFrame transformations.


def _find_near_exact_copies(
    docs: DataFrame, words: DataFrame, matching: MatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Run steps 1 to 4. Return ``_RESULT_FIELDS`` rows, and each document's single and paired seed matches as ``leads``."""

    def extract_short_seeds(batch: pa.RecordBatch) -> Iterator[Occurrences]:
        return (
            extract_minimizers(chunk, matching.seed_words, matching.spacing)
            for chunk in iter_chunks([batch])
        )

    def extract_paired_seeds(batch: pa.RecordBatch) -> Iterator[Occurrences]:
        yield build_paired_seeds(batch, matching.min_words, matching.seed_words)

    with _find_recurring_seeds(
        docs.withColumn("text", sanitize_text()), extract_short_seeds
    ) as seeds_df:
        matches_df = materialize(_collect_matches(seeds_df))
    with _find_recurring_seeds(matches_df, extract_paired_seeds) as pairs_df:
        pair_matches_df = _collect_matches(
            pairs_df.where("doc_id != source_id")
        ).withColumnRenamed("matches", "pair_matches")
        all_matches_df = matches_df.join(materialize(pair_matches_df), "doc_id", "left")
    chained_df = materialize(
        _map_documents(all_matches_df, _chain_matches, _CHAINED_FIELDS, matching)
    )

    excerpts_df = _with_excerpts(chained_df.select("doc_id", F.inline("chains")), words)
    candidates_df = words.join(chained_df.drop("chains").hint("merge"), "doc_id").join(
        excerpts_df, "doc_id", "left"
    )
    aligned_df = materialize(
        _map_documents(candidates_df, _align_chains, _ALIGNED_FIELDS, matching)
    )
    result_df = materialize(
        aligned_df.drop("staying").union(_find_exact_repeats(aligned_df, matching))
    )
    return result_df, all_matches_df.select(
        "doc_id",
        F.concat("matches", F.coalesce("pair_matches", F.array())).alias("leads"),
    )


def _with_edited_copies(
    near_exact_df: DataFrame,
    leads: DataFrame,
    words: DataFrame,
    buckets: int,
    matching: MatchConfig,
) -> DataFrame:
    """Add the edited passages found by dense seeding (step 5) to ``near_exact_df``."""

    def pack_dense_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in chunk_slices(batch["words"])
        ):
            yield pack_seeds(
                *_extract_dense_seeds(chunk, matching.dense_words), buckets
            )

    known_df = _collect_passages(
        near_exact_df.select("doc_id", "checksum", F.inline("passages")), "known"
    )
    matches_df = _collect_matches(
        find_cross_document_seeds(
            words.join(known_df, "doc_id", "left").mapInArrow(
                pack_dense_seeds, PACKED_SEEDS_SCHEMA
            )
        )
    )
    matches_df = matches_df.join(leads, "doc_id", "left").join(
        known_df, "doc_id", "left"
    )
    with materialized(
        _map_documents(matches_df, _group, _GROUPED_FIELDS, matching)
    ) as grouped_df:
        excerpts_df = _with_excerpts(
            grouped_df.select("doc_id", F.inline("chains")), words
        )
        candidates_df = words.join(excerpts_df.hint("merge"), "doc_id").join(
            known_df, "doc_id", "left"
        )
        expanded_df = materialize(
            _map_documents(candidates_df, _expand_passages, _RESULT_FIELDS, matching)
        )
    return near_exact_df.join(
        expanded_df, ["doc_id", "checksum"], "left_anti"
    ).unionByName(expanded_df)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a step's shuffle files once its result is materialized, without waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _collect_passages(passages: DataFrame, name: str) -> DataFrame:
    sorted_passages = F.sort_array(
        F.collect_list(F.struct(*PASSAGE_TYPE.names, "checksum"))
    )
    return passages.groupBy("doc_id").agg(sorted_passages.alias(name))


@contextmanager
def _find_recurring_seeds(
    rows: DataFrame, seeds_of: Callable[..., Iterable[Occurrences]]
) -> Iterator[DataFrame]:
    """Run ``find_first_occurrences`` on all seeds, materializing them because a rescan might batch rows differently."""

    def to_seed_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (build_seed_batch(seeds_of(batch)) for batch in batches)

    with materialized(rows.mapInArrow(to_seed_batches, SEEDS_SCHEMA)) as seeds_df:
        yield find_first_occurrences(seeds_df)


def _collect_matches(df: DataFrame) -> DataFrame:
    """Collect ``matches`` per document as flat (start, source id, source start) triples. There are fewer matches than words."""
    triples = F.collect_set(
        F.array(F.col("start").cast("long"), "source_id", "source_start")
    )
    return df.groupBy("doc_id").agg(F.flatten(F.sort_array(triples)).alias("matches"))


def _map_documents(
    rows: DataFrame,
    func: Callable,
    fields: dict[str, pa.DataType],
    matching: MatchConfig,
) -> DataFrame:
    """Apply ``func`` to each row, passing columns as keyword arguments, and drop ``None`` results."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[offset : offset + _ROW_BATCH_SIZE]
            for batch in batches
            for offset in range(0, len(batch), _ROW_BATCH_SIZE)
        ):
            results = (
                func(matching, **row) for row in python_values(chunk.to_struct_array())
            )
            yield pa.RecordBatch.from_struct_array(
                pa.array(filter(None, results), pa.struct(fields))
            )

    return rows.mapInArrow(map_batches, from_arrow_type(pa.struct(fields)))


def _with_excerpts(chains: DataFrame, words: DataFrame) -> DataFrame:
    """Attach each chain's source excerpt as ``words`` and collect the ``chains`` by ``doc_id``."""
    ranges = F.collect_set(F.struct("low", "high")).alias("ranges")
    ranges_df = chains.groupBy(F.col("source_id").alias("doc_id")).agg(ranges)
    low_byte = F.col("low") * _WORD_CODE_DTYPE.itemsize
    high_byte = F.col("high") * _WORD_CODE_DTYPE.itemsize
    num_salts = compute_salt_counts(chains.groupBy("source_id").count(), _HOT_CHAINS)
    excerpts_df = (
        words.join(ranges_df.hint("merge"), "doc_id")
        .select(F.col("doc_id").alias("source_id"), F.inline("ranges"), "words")
        .withColumn("words", F.substr("words", low_byte + 1, high_byte - low_byte))
        .withColumn("salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    )
    salted_chains_df = chains.withColumn(
        "salt", F.pmod(F.xxhash64("doc_id"), num_salts).cast("int")
    )
    joined_df = salted_chains_df.join(
        excerpts_df.hint("merge"), ["source_id", "low", "high", "salt"]
    )
    return joined_df.groupBy("doc_id").agg(
        F.collect_list(F.struct(*_CHAIN_TYPE.names, "words")).alias("chains")
    )


def _find_exact_repeats(aligned_df: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return ``_RESULT_FIELDS`` rows for the passage-length shingles that would remain in more than one document."""

    def extract_long_seeds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for spans in (
            batch[rows] for batch in batches for rows in chunk_slices(batch["words"])
        ):
            codes = np.frombuffer(
                b"".join(spans["words"].to_pylist()), _WORD_CODE_DTYPE
            )
            lengths = (
                pc.binary_length(spans["words"]).to_numpy() // _WORD_CODE_DTYPE.itemsize
            )
            span_idx, positions = expand_segments(lengths)
            doc_ids, starts = (
                spans[name].to_numpy()[span_idx] for name in ("doc_id", "start")
            )
            hashes = shingle_hashes(mix64(codes + np.uint64(1)), width)
            in_bounds = positions + width <= lengths[span_idx]
            yield build_seed_batch(
                [
                    (
                        hashes[in_bounds],
                        doc_ids[in_bounds],
                        (starts + positions)[in_bounds],
                    )
                ]
            )

    width = matching.min_words
    seeds_df = materialize(
        aligned_df.select("doc_id", F.inline("staying")).mapInArrow(
            extract_long_seeds, SEEDS_SCHEMA
        )
    )
    repeats_df = _collect_matches(
        find_first_occurrences(seeds_df).where("doc_id != source_id")
    )
    # Skip ids shared by different texts, since their seeds can't be attributed to a single text.
    checksums_df = aligned_df.groupBy("doc_id").agg(
        F.min("checksum").alias("checksum"), F.max("checksum").alias("other")
    )
    unambiguous_df = checksums_df.where("checksum = other").drop("other")
    return _map_documents(
        repeats_df.join(unambiguous_df, "doc_id"), _merge_runs, _RESULT_FIELDS, matching
    )


# Per-document processing.


def _chain_matches(
    matching: MatchConfig,
    doc_id: int,
    matches: list[int],
    pair_matches: list[int] | None,
) -> tuple | None:
    """Return a ``_CHAINED_FIELDS`` row with the document's chains and recurring spans, or ``None`` if it has neither."""
    triples = sorted([*_iter_triples(matches), *_iter_triples(pair_matches or [])])
    margin = matching.spacing - 1
    spans = (
        (cluster[0][0] - margin, cluster[-1][0] + matching.seed_words + margin)
        for cluster in _cluster_matches(triples, margin + 2)
    )
    recurring = [
        (max(0, start), end)
        for start, end in spans
        if end - start >= matching.min_words
    ]

    cross_doc_clusters = _cluster_matches(
        [triple for triple in triples if triple[1] != doc_id], matching.min_words
    )
    candidates = [
        triple
        for cluster in cross_doc_clusters
        if cluster[-1][0] - cluster[0][0] >= matching.seed_words
        for triple in cluster
    ]
    distinct_matches = _drop_periodic_matches(candidates, matching)
    chains = []
    for source_id, anchors in _group_anchors_by_source(
        distinct_matches, matching.seed_words, matching.spacing
    ):
        for starts, source_starts, lengths in (
            zip(*chain) for chain in build_chains(anchors)
        ):
            excerpt_bounds = _excerpt_range(
                source_starts[0], source_starts[-1] + lengths[-1], matching.min_words
            )
            chains.append((source_id, *excerpt_bounds, starts, source_starts))
    return (doc_id, chains, recurring) if chains or recurring else None


def _align_chains(
    matching: MatchConfig,
    doc_id: int,
    words: bytes,
    recurring: list,
    chains: list[dict] | None,
) -> tuple:
    """Return an ``_ALIGNED_FIELDS`` row: passages aligned along the chains, and recurring spans they don't fully cover."""
    codes = np.frombuffer(words, _WORD_CODE_DTYPE)
    width = matching.min_words
    passages = []
    tokens = codes.tolist()
    for chain in chains or []:
        source, low = (
            np.frombuffer(chain["words"], _WORD_CODE_DTYPE).tolist(),
            chain["low"],
        )
        anchors = zip(
            chain["starts"], (start - low for start in chain["source_starts"])
        )
        for alignment in align(tokens, source, anchors, matching.min_similarity):
            if alignment.end - alignment.start >= width:
                source_span = (
                    chain["source_id"],
                    low + alignment.source_start,
                    low + alignment.source_end,
                )
                passages.append(
                    (alignment.start, alignment.end, *source_span, alignment.similarity)
                )

    def rolling_sum(mask: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(mask)
        return prefix_sums[width:] - prefix_sums[:-width]

    is_unresolved = (rolling_sum(_coverage_mask(recurring, len(tokens))) == width) & (
        rolling_sum(_coverage_mask(passages, len(tokens))) < width
    )
    edges = np.flatnonzero(np.diff(is_unresolved, prepend=False, append=False)).tolist()
    unresolved_spans = [
        (start, codes[start : end + width - 1].tobytes())
        for start, end in zip(edges[::2], edges[1::2])
    ]
    return (
        doc_id,
        zlib.crc32(words),
        _drop_redundant_passages(passages),
        unresolved_spans,
    )


def _merge_runs(
    matching: MatchConfig, doc_id: int, matches: list[int], checksum: int
) -> tuple:
    """Merge the matches of passage-length seeds into passages and return a ``_RESULT_FIELDS`` row."""
    passages = [
        (start, start + length, source_id, source_start, source_start + length, 1.0)
        for source_id, anchors in _group_anchors_by_source(
            _iter_triples(matches), matching.min_words, matching.min_words
        )
        for start, source_start, length in anchors
    ]
    return doc_id, checksum, _drop_redundant_passages(passages)


def _extract_dense_seeds(
    rows: pa.RecordBatch, width: int
) -> tuple[Occurrences, np.ndarray]:
    """Return the ``width``-word shingles outside ``known`` exact passages, and a mask of those with a retained word."""
    texts = rows["words"].to_pylist()
    codes = np.frombuffer(b"".join(texts), _WORD_CODE_DTYPE)
    lengths = pc.binary_length(rows["words"]).to_numpy() // _WORD_CODE_DTYPE.itemsize
    row_idx, positions = expand_segments(lengths)
    is_seed = positions + width <= lengths[row_idx]
    is_query = np.ones(len(codes), np.bool_)
    for offset, words, known in zip(
        lengths_to_offsets(lengths).tolist(), texts, python_values(rows["known"])
    ):
        for start, end, *_, similarity in _filter_passages_by_checksum(words, known):
            (is_seed if similarity == 1 else is_query)[
                offset + start : offset + end - width + 1
            ] = False
    hashes = shingle_hashes(mix64(codes + np.uint64(1)), width)
    return (
        hashes[is_seed],
        rows["doc_id"].to_numpy()[row_idx[is_seed]],
        positions[is_seed],
    ), is_query[is_seed]


def _group(
    matching: MatchConfig,
    doc_id: int,
    matches: list[int],
    leads: list | None,
    known: list | None,
) -> tuple | None:
    """Group matches by excerpt into a ``_GROUPED_FIELDS`` row, keeping regions with enough dense matches for a passage."""
    width = matching.dense_words
    margin = 2 * matching.min_words
    min_matches = max(1, matching.unchanged_runs(width))
    # In a passage of any length, ``min_matches`` unchanged shingles start within a window of this many words.
    window_size = (2 * min_matches + width - 3) / max(
        matching.unchanged_share(width), TOLERANCE
    )
    is_matched = _coverage_mask(
        ((passage["start_word"], passage["end_word"]) for passage in known or []),
        matches[-3] + margin,
    )
    is_matched[matches[::3]] = True
    starts = np.flatnonzero(is_matched)
    window_idx = np.flatnonzero(
        starts[min_matches - 1 :] - starts[: max(0, len(starts) - min_matches + 1)]
        <= window_size
    )
    candidate_starts = set(
        starts[np.unique(window_idx[:, None] + np.arange(min_matches))].tolist()
    ).intersection(matches[::3])
    if not candidate_starts:
        return None
    triples = sorted(
        triple
        for triple in _iter_triples(matches + (leads or []))
        if triple[0] in candidate_starts
    )
    chains = []
    for source_id, anchors in _group_anchors_by_source(
        _drop_periodic_matches(triples, matching), width, 0
    ):
        if source_id != doc_id:
            for cluster in _cluster_matches(
                sorted(
                    (source_start, start, source_start + length)
                    for start, source_start, length in anchors
                ),
                2 * margin,
            ):
                source_starts, doc_starts, source_ends = zip(*cluster)
                chains.append(
                    (
                        source_id,
                        *_excerpt_range(source_starts[0], max(source_ends), margin),
                        doc_starts,
                        source_starts,
                    )
                )
    return doc_id, chains


def _expand_passages(
    matching: MatchConfig,
    doc_id: int,
    words: bytes,
    chains: list[dict],
    known: list | None,
) -> tuple | None:
    """Add passages around uncovered anchors to ``known``. Return a ``_RESULT_FIELDS`` row, or ``None`` if none are new."""
    codes = np.frombuffer(words, _WORD_CODE_DTYPE)
    passages = _filter_passages_by_checksum(words, known)
    new_passages = []
    tokens = codes.tolist()
    covered = _coverage_mask(passages, len(codes))
    in_source = np.zeros(np.iinfo(_WORD_CODE_DTYPE).max + 1, np.bool_)
    thresholds = (matching.min_words, matching.min_similarity)
    width = matching.dense_words
    block_size = 2 * matching.min_words
    for chain in sorted(
        chains,
        key=lambda chain: (-len(chain["starts"]), chain["source_id"], chain["low"]),
    ):
        source = np.frombuffer(chain["words"], _WORD_CODE_DTYPE).astype(np.intp)
        low = chain["low"]
        in_source[source] = True
        # Prefilter once per block, so that nearby anchors share one check of the surrounding words.
        block_starts = {
            start // block_size: start - start % block_size for start in chain["starts"]
        }
        overlap_masks = {
            block: in_source.take(
                codes[max(0, pos - block_size) : pos + 2 * block_size]
            )
            for block, pos in block_starts.items()
        }
        candidate_blocks = {
            block
            for block, mask in overlap_masks.items()
            if could_align(mask, *thresholds)
        }
        in_source[source] = False
        for start, source_start in zip(chain["starts"], chain["source_starts"]):
            if start // block_size not in candidate_blocks:
                continue
            excerpt_pos = source_start - low
            max_length = min(len(codes) - start, len(source) - excerpt_pos)
            # Verify the anchor, since it may belong to a different text with the same id.
            match_length = (
                np.argmin(
                    np.append(
                        codes[start:][:max_length] == source[excerpt_pos:][:max_length],
                        False,
                    )
                )
                if max_length > 0
                else 0
            )
            if match_length < width or covered[start : start + match_length].all():
                continue
            if alignment := find_longest_alignment(
                tokens, source.tolist(), start, excerpt_pos, *thresholds
            ):
                covered[alignment.start : alignment.end] = True
                source_span = (
                    chain["source_id"],
                    low + alignment.source_start,
                    low + alignment.source_end,
                )
                new_passages.append(
                    (alignment.start, alignment.end, *source_span, alignment.similarity)
                )
    return (
        (doc_id, zlib.crc32(words), _drop_redundant_passages(passages + new_passages))
        if new_passages
        else None
    )


def _filter_passages_by_checksum(words: bytes, known: list[dict] | None) -> list[tuple]:
    checksum = zlib.crc32(words)
    return [
        tuple(passage.values())[:-1]
        for passage in known or []
        if passage["checksum"] == checksum
    ]


def _drop_periodic_matches(
    triples: list[tuple], matching: MatchConfig
) -> Iterable[tuple]:
    """Keep one match per source position and passage-length block, since periodic text matches a position repeatedly."""
    return {
        (start // matching.min_words, *source): (start, *source)
        for start, *source in triples[::-1]
    }.values()


def _excerpt_range(first: int, end: int, margin: int) -> tuple[int, int]:
    low, high = max(0, first - margin), end + margin
    return low - low % _EXCERPT_BLOCK_WORDS, high + -high % _EXCERPT_BLOCK_WORDS


def _iter_triples(matches: list[int]) -> Iterator[tuple[int, int, int]]:
    return zip(matches[::3], matches[1::3], matches[2::3])


def _cluster_matches(triples: list[tuple], gap: int) -> list[list[tuple]]:
    """Split sorted matches into clusters wherever consecutive starts are at least ``gap`` apart."""
    clusters: list[list[tuple]] = []
    for triple in triples:
        if not clusters or triple[0] - clusters[-1][-1][0] >= gap:
            clusters.append([])
        clusters[-1].append(triple)
    return clusters


def _group_anchors_by_source(
    triples: Iterable[tuple], seed_words: int, spacing: int
) -> Iterator[tuple[int, list[Anchor]]]:
    by_source = defaultdict(list)
    for start, source_id, source_start in triples:
        by_source[source_id].append((start, source_start))
    return (
        (source_id, build_anchors(seeds, seed_words, spacing))
        for source_id, seeds in by_source.items()
    )


def _drop_redundant_passages(passages: list[tuple]) -> list[tuple]:
    """Sort the passages and drop those fully covered by the others."""
    result: list[tuple] = []
    for passage in sorted(
        passages, key=lambda passage: (passage[0], -passage[1], passage[2:])
    ):
        if not result or passage[1] > result[-1][1]:
            if len(result) > 1 and passage[0] <= result[-2][1]:
                result.pop()
            result.append(passage)
    return result


def _coverage_mask(ranges: Iterable, words: int) -> np.ndarray:
    covered = np.zeros(words, np.bool_)
    for start, end, *_ in ranges:
        covered[start:end] = True
    return covered


def _codes(texts: pa.Array) -> pa.Array:
    words = tokenize_whitespace(texts)
    return pa.array(
        [
            doc_codes.tobytes()
            for doc_codes in np.split(
                words.hashes().astype(_WORD_CODE_DTYPE), words.bounds[1:-1]
            )
        ],
        pa.binary(),
    )


def _strip_passages(texts: pa.Array, passage_lists: pa.Array) -> pa.Array:
    """Remove each text's passages, returning a ``_CLEANED_TEXT_TYPE`` struct per text, or null if it has no passages."""
    words, (data, text_bounds) = tokenize_whitespace(texts), encode_texts(texts)
    codes = words.hashes().astype(_WORD_CODE_DTYPE)
    results: list[tuple | None] = [None] * len(texts)
    for row in np.flatnonzero(passage_lists.is_valid()).tolist():
        word_slice = slice(*words.bounds[row : row + 2])
        start = text_bounds[row]
        end = text_bounds[row + 1] - 1
        checksum = zlib.crc32(codes[word_slice])
        if passages := [
            tuple(passage.values())[:-1]
            for passage in passage_lists[row].as_py()
            if passage["checksum"] == checksum
        ]:
            is_removed = _coverage_mask(passages, word_slice.stop - word_slice.start)
            keep_mask = np.repeat(
                np.append(True, ~is_removed),
                np.diff(words.starts[word_slice], prepend=start, append=end),
            )
            results[row] = (
                data[start:end][keep_mask].tobytes().decode(),
                int(is_removed.sum()),
                passages,
            )
    return pa.array(results, _CLEANED_TEXT_TYPE)
