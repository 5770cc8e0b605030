"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily parsed into the longest phrases that occur in a language's training sample. Its cross-entropy under
that language is estimated as ``phrase_count * log(sample_length) / text_length``, and the language with the lowest
estimate is selected. Text is normalized to lowercase letters, with a single space after each word.
"""

from dataclasses import dataclass
from itertools import chain, zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimtide.llm.arrays import lengths_to_offsets, sum_segments, expand_segments
from claimtide.llm.batches import (
    CHUNK_BYTES,
    apply_text_udf,
    sanitize_text,
    to_struct_array,
)
from claimtide.llm.samples import is_bottom_k_candidate
from claimtide.llm.suffix_automaton import (
    PADDING,
    PhraseCounter,
    build_suffix_automaton,
)
from claimtide.llm.words import tokenize_alphanumeric, normalize_whitespace
from claimtide.operators.joins import broadcast_if_small, lookup_join
from claimtide.runtime.scratch import materialize, materialized

UNDETERMINED = "und"

LANGUAGE_TYPE = pa.struct(
    {"lang": pa.string(), "score": pa.float64(), "bits_per_byte": pa.float64()}
)

# Texts are split into lanes of this length so that thousands can be parsed at once. Phrases never span lanes.
LANE_BYTES = 128

# Cap on a lane's cost above that of its best-matching language, in bits per byte. Foreign characters are very
# expensive to encode, so without the cap a quotation could outweigh the surrounding text.
_MAX_EXCESS_BITS = 0.75

# Extra bits that halve a language's likelihood. This softens the scores, because the entropy estimate is noisy.
_BITS_PER_HALVING = 4

_LETTER_PATTERN = r"\p{L}"
_SNIPPET_WORDS = 32


@dataclass(frozen=True)
class LanguageProfile:
    """A fitted language profile: the training sample's length and its suffix automaton transitions."""

    name: str
    sample_bytes: int
    transitions: np.ndarray


def fit_languages(
    labelled_docs: DataFrame,
    *,
    sample_documents: int = 256,
    sample_bytes: int = 48 << 10,
    total_bytes: int = 8 << 20
) -> list[LanguageProfile]:
    """Fit a profile for each ``lang`` in ``labelled_docs`` from its ``text``, building the automata in parallel tasks.

    Each language's sample has at most ``sample_bytes``, drawn evenly from up to ``sample_documents`` distinct texts.
    With many languages, samples shrink to a combined ``total_bytes``; an automaton can be up to 36 times the size of
    its sample. Lines shared across languages are treated as boilerplate and used only if a language has no other text.
    Rows with a null language or no letters are ignored, and texts are deduplicated.
    """
    valid_docs = labelled_docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    texts = valid_docs.select("lang", "text", F.xxhash64("text").alias("draw"))
    with materialized(
        _bottom_k_per_language(
            texts.select("lang", "draw").distinct(), sample_documents
        )
    ) as sampled_keys:
        num_docs, num_languages = sampled_keys.agg(
            F.count("*"), F.count_distinct("lang")
        ).first()
        max_bytes = max(1, min(sample_bytes, total_bytes // max(num_languages, 1)))

        def build_profile(rows: pa.Table) -> pa.Table:
            preferred_rows = rows.filter(
                pc.equal(rows["is_shared"], pc.all(rows["is_shared"]))
            ).sort_by("draw")
            sample = _build_sample(preferred_rows["text"].combine_chunks(), max_bytes)
            automaton = build_suffix_automaton(sample).tobytes()
            return pa.table(
                {
                    "lang": rows["lang"][:1],
                    "size": [len(sample)],
                    "automaton": [automaton],
                }
            )

        profile_rows = (
            _split_shared_lines(
                texts.join(
                    broadcast_if_small(sampled_keys, num_docs),
                    ["lang", "draw"],
                    "left_semi",
                ).distinct()
            )
            .repartition(max(num_languages, 1), "lang")
            .groupBy("lang")
            .applyInArrow(build_profile, "lang string, size long, automaton binary")
            .collect()
        )
    return [
        LanguageProfile(name, size, np.frombuffer(table, np.int32).reshape(-1, 3))
        for name, size, table in sorted(profile_rows)
    ]


def with_language(docs: DataFrame, languages: list[LanguageProfile]) -> DataFrame:
    """Add a ``language`` struct with the detected ``lang``, a ``score`` from 0 to 1, and ``bits_per_byte``.

    The score is the detected language's normalized likelihood. Ties go to the language that sorts first. The result is
    ``UNDETERMINED`` with score 0 if the text is null or has no letters, or if ``languages`` is empty. Each row is
    classified independently on its full ``text``. Other columns pass through, including nulls; an existing ``language``
    column is replaced.
    """
    return docs.withColumn(
        "language",
        apply_text_udf(
            lambda texts: _detect_languages(texts, languages),
            LANGUAGE_TYPE,
            4 * CHUNK_BYTES,
        ),
    )


def _detect_languages(texts: pa.Array, languages: list[LanguageProfile]) -> pa.Array:
    if not languages:
        return pa.array([(UNDETERMINED, 0.0, None)] * len(texts), LANGUAGE_TYPE)
    lanes, lane_offsets, lane_bytes = _lanes(texts)
    bits_per_phrase = np.log2([language.sample_bytes + 256 for language in languages])
    phrase_counts = np.array(
        [PhraseCounter.of(language.transitions).count(lanes) for language in languages]
    )
    lane_bits = phrase_counts * bits_per_phrase[:, None]
    capped_bits = np.minimum(
        lane_bits, lane_bits.min(axis=0) + _MAX_EXCESS_BITS * lane_bytes
    )
    text_bits = np.array(
        [sum_segments(language_bits, lane_offsets) for language_bits in capped_bits]
    )
    best_language = text_bits.argmin(axis=0)
    min_bits = text_bits.min(axis=0)
    confidence = 1 / np.exp2((min_bits - text_bits) / _BITS_PER_HALVING).sum(axis=0)

    has_letter = np.asarray(pc.match_substring_regex(texts, _LETTER_PATTERN))
    names = pa.array([*(language.name for language in languages), UNDETERMINED])
    return to_struct_array(
        lang=names.take(np.where(has_letter, best_language, len(languages))),
        score=confidence * has_letter,
        bits_per_byte=pa.array(
            min_bits / np.maximum(sum_segments(lane_bytes, lane_offsets), 1),
            mask=~has_letter,
        ),
    )


def _lanes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a padded matrix with one lane per column, each text's column offsets, and each lane's length."""
    words = normalize_whitespace(tokenize_alphanumeric(texts, digits=False))
    text_offsets = np.append(0, words.ends + 1)[words.bounds]
    lengths = np.diff(text_offsets)
    lane_counts = -(-lengths // LANE_BYTES)
    text_indices, lane_indices = expand_segments(lane_counts)
    lane_bytes = np.minimum(
        lengths[text_indices] - lane_indices * LANE_BYTES, LANE_BYTES
    )
    data_mask = np.arange(LANE_BYTES) < lane_bytes[:, None]
    lanes = np.full(data_mask.shape, PADDING, np.uint8)
    lanes[data_mask] = words.data[: text_offsets[-1]]
    return np.ascontiguousarray(lanes.T), lengths_to_offsets(lane_counts), lane_bytes


def _bottom_k_per_language(hashes: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` smallest hashes per language, prefiltering so that large languages don't become hot keys."""
    materialized_hashes = materialize(hashes)
    with_counts = lookup_join(
        materialized_hashes, materialized_hashes.groupBy("lang").count(), "lang"
    )
    rank = F.row_number().over(Window.partitionBy(F.struct("lang")).orderBy("draw"))
    ranked = with_counts.filter(
        is_bottom_k_candidate(F.col("draw"), k, F.col("count"))
    ).withColumn("turn", rank)
    return ranked.filter(F.col("turn") <= k).select("lang", "draw")


def _split_shared_lines(texts: DataFrame) -> DataFrame:
    """Split each text into up to two rows: lines that also occur in another language (``is_shared``), and the rest."""
    line = F.col("line")
    lines = texts.select(
        "lang",
        "draw",
        F.explode(F.array_distinct(F.split(sanitize_text(), "\n"))).alias("line"),
    )
    shared_flags = lines.groupBy(line).agg(
        (F.min("lang") != F.max("lang")).alias("is_shared")
    )
    return (
        lookup_join(lines.filter(line.rlike(_LETTER_PATTERN)), shared_flags, "line")
        .groupBy("lang", "draw", "is_shared")
        .agg(F.array_join(F.sort_array(F.collect_list(line)), " ").alias("text"))
    )


def _build_sample(texts: pa.Array, max_bytes: int) -> bytes:
    """Concatenate distinct random snippets, taken round-robin from the texts, up to ``max_bytes``."""
    words = normalize_whitespace(tokenize_alphanumeric(texts, digits=False))
    data = words.data.tobytes()
    word_offsets = np.append(0, words.ends + 1)
    rng = np.random.default_rng(0)
    snippets_by_text = []
    for first, end in zip(words.bounds, words.bounds[1:]):
        starts = rng.permutation(np.arange(first, end, _SNIPPET_WORDS))
        snippets_by_text.append(
            [
                data[
                    word_offsets[start] : word_offsets[min(start + _SNIPPET_WORDS, end)]
                ]
                for start in starts
            ]
        )
    interleaved = chain.from_iterable(zip_longest(*snippets_by_text, fillvalue=b""))
    return b"".join(dict.fromkeys(interleaved))[:max_bytes]
