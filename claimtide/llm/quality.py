"""Document quality scoring with a conditional random field (CRF) that labels each line as good or bad.

Each line is classified using its own features and those of the previous and next lines. A document's quality score is
the expected fraction of its text that is in good lines.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    sum_segments,
    mix64,
    expand_segments,
)
from claimtide.llm.batches import apply_text_udf, to_list_array, to_struct_array
from claimtide.llm.crf import ChainCrf, fit_crf
from claimtide.llm.samples import sample_labelled_texts, sample_bottom_k
from claimtide.llm.words import Words, is_between, is_whitespace, encode_texts
from claimtide.runtime.scratch import materialized

QUALITY_TYPE = pa.struct({"score": pa.float64(), "line_scores": pa.list_(pa.float64())})

# Documents and lines that score below this threshold are classified as bad.
THRESHOLD = 0.5

_LINE_FEATURES = 14
_SHORT_WORD_BYTES = 3

# Number of runs per training chain, and maximum lines per run (consecutive lines from one document).
_RUNS_PER_CHAIN = 3
_RUN_LINES = 8


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_per_class: int = 4_000,
    max_runs: int = 8_000,
    penalty: float = 1.0,
) -> ChainCrf:
    """Train the line quality CRF on ``labels`` (``doc_id`` and ``label``, where 1 means good).

    Lines inherit their document's label. Single-document chains would contain no label transitions, so documents are
    split into short runs of lines, and runs from different documents are concatenated into chains. Training uses at
    most ``max_runs`` runs, sampled from at most ``sample_per_class`` documents per class.

    Texts are deduplicated. If there is no labelled text, the returned model scores every line 0.5.
    """
    sample = sample_labelled_texts(docs, labels, sample_per_class)
    runs_col = apply_text_udf(_extract_line_runs, pa.list_(pa.list_(pa.float32())))
    all_runs = sample.select(
        "label",
        F.xxhash64("text").alias("origin"),
        F.posexplode(runs_col).alias("number", "features"),
    )
    with materialized(all_runs) as materialized_runs:
        runs = sample_bottom_k(
            materialized_runs, F.xxhash64("origin", "number", "label"), max_runs
        ).toArrow()
    if not len(runs):
        return ChainCrf(np.zeros(3 * _LINE_FEATURES), 0.0, np.zeros((2, 2)))

    run_features = runs["features"].combine_chunks()
    line_counts = run_features.value_lengths().to_numpy() // _LINE_FEATURES
    chain_offsets = np.append(
        lengths_to_offsets(line_counts)[:-1:_RUNS_PER_CHAIN], line_counts.sum()
    )
    line_features = (
        run_features.flatten().to_numpy().astype(np.float64).reshape(-1, _LINE_FEATURES)
    )
    return fit_crf(
        _add_neighbour_features(line_features, chain_offsets),
        np.repeat(runs["label"].to_numpy(), line_counts),
        chain_offsets,
        penalty,
    )


def with_quality(docs: DataFrame, model: ChainCrf) -> DataFrame:
    """Add a ``quality`` struct with the document ``score`` (0 to 1) and each line's probability of being good.

    Lines are weighted by their non-whitespace byte count. The score depends only on a row's full ``text``, so
    duplicate and tied rows get equal scores. Null, empty or blank text scores 0. Other columns pass through, nulls
    included; an existing ``quality`` column is replaced.
    """
    return docs.withColumn(
        "quality",
        apply_text_udf(lambda texts: _score_texts(texts, model), QUALITY_TYPE),
    )


def filter_by_quality(
    docs: DataFrame, model: ChainCrf, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose :func:`with_quality` score is at least ``threshold``."""
    return docs.where(
        apply_text_udf(
            lambda texts: _score_texts(texts, model).field("score"), pa.float64()
        )
        >= threshold
    )


def _score_texts(texts: pa.Array, model: ChainCrf) -> pa.StructArray:
    features, line_lengths, offsets = _extract_line_features(texts)
    line_scores = model.marginals(_add_neighbour_features(features, offsets), offsets)
    scores = sum_segments(line_scores * line_lengths, offsets) / np.maximum(
        sum_segments(line_lengths, offsets), 1
    )
    return to_struct_array(
        score=scores, line_scores=to_list_array(offsets, line_scores)
    )


def _extract_line_runs(texts: pa.Array) -> pa.ListArray:
    """Split each text into runs of lines and return the flattened line features of each run."""
    features, _, offsets = _extract_line_features(texts)
    run_counts = -(-np.diff(offsets) // _RUN_LINES)
    text_idx, run_idx = expand_segments(run_counts)
    run_offsets = np.append(offsets[text_idx] + run_idx * _RUN_LINES, offsets[-1])
    return to_list_array(
        lengths_to_offsets(run_counts),
        to_list_array(
            run_offsets * _LINE_FEATURES, features.astype(np.float32).ravel()
        ),
    )


def _add_neighbour_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features to each line, padding with its own at chain boundaries."""
    prev_idx = np.arange(len(features)) - 1
    next_idx = np.arange(len(features)) + 1
    prev_idx[offsets[:-1]] += 1
    next_idx[offsets[1:] - 1] -= 1
    return np.hstack([features, features[prev_idx], features[next_idx]])


def _extract_line_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return language-independent line features, line lengths, and the offsets delimiting each text's lines."""
    data, text_byte_offsets = encode_texts(texts, ending="\n")
    line_byte_offsets = np.append(0, np.flatnonzero(data == ord("\n")) + 1)
    offsets = np.searchsorted(line_byte_offsets, text_byte_offsets)
    words = Words.marked(data, line_byte_offsets, ~is_whitespace(data))
    hashes = words.hashes()
    line_ids = words.owners()
    word_lengths = words.ends - words.starts
    line_lengths = sum_segments(word_lengths, words.bounds)
    word_counts = np.diff(words.bounds)
    has_words = word_counts > 0

    def byte_fraction(mask: np.ndarray) -> np.ndarray:
        return np.diff(
            np.searchsorted(np.flatnonzero(mask), line_byte_offsets)
        ) / np.maximum(line_lengths, 1)

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return sum_segments(mask, words.bounds) / np.maximum(word_counts, 1)

    is_upper = is_between(data, "A", "Z")
    is_digit = is_between(data, "0", "9")
    is_letter = is_upper | is_between(data, "a", "z") | (data >= 0x80)
    is_period_or_comma = (data == ord(".")) | (data == ord(","))
    word_keys = hashes ^ mix64(line_ids.view(np.uint64))
    line_keys = sum_segments(hashes, words.bounds, np.uint64) ^ mix64(
        offsets_to_segment_ids(offsets).view(np.uint64)
    )
    first_byte, last_byte = np.zeros((2, len(line_lengths)), np.uint8)
    first_byte[has_words] = data[words.starts[words.bounds[:-1][has_words]]]
    last_byte[has_words] = data[words.ends[words.bounds[1:][has_words] - 1] - 1]

    features = [
        has_words,
        np.log1p(line_lengths),
        np.log1p(line_lengths / np.maximum(word_counts, 1)),
        byte_fraction(is_upper & np.roll(is_letter, 1)),
        byte_fraction(is_digit),
        byte_fraction(is_period_or_comma),
        byte_fraction(
            ~(is_letter | is_digit | is_period_or_comma | is_whitespace(data))
        ),
        word_fraction(word_lengths <= _SHORT_WORD_BYTES),
        word_fraction(~is_letter[words.starts]),
        word_fraction(np.diff(word_keys, prepend=np.uint64(0)) == 0),
        word_fraction(pd.Index(word_keys).duplicated()),
        pd.Index(line_keys).duplicated() & has_words,
        is_between(first_byte, "a", "z"),
        np.isin(last_byte, list(b".?!")),
    ]
    return np.column_stack(features), line_lengths, offsets
