"""Toxicity scoring using the likelihood ratio of two Kneser-Ney trigram models, for toxic and ordinary text.

Toxic and ordinary texts differ in only a few percent of their words. Independently trained models would differ on
every word due to sampling noise, which would overwhelm the signal, so the two share parameters where possible:

- A word is modelled per class only if the word, its stem or a bigram containing it is much more frequent in one class.
  All other words map to one shared symbol. Their probabilities within it use shared counts and cancel in the ratio.
- Both models back off to continuation counts pooled over both classes, which smooths n-grams that are rare or unseen
  in one class.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimtide.llm.arrays import sum_segments, mix64
from claimtide.llm.batches import (
    CHUNK_BYTES,
    iter_chunks,
    apply_text_udf,
    to_struct_array,
)
from claimtide.llm.kneser_ney import KneserNey, continuation_probabilities
from claimtide.llm.optimize import minimize, sigmoid
from claimtide.llm.samples import sample_labelled_texts
from claimtide.llm.words import Words, tokenize_alphanumeric, shingle_hashes
from claimtide.runtime.scratch import materialize, materialized

TOXICITY_TYPE = pa.struct(
    dict.fromkeys(
        ["score", "toxic_log_likelihood", "ordinary_log_likelihood"], pa.float64()
    )
)

_NGRAM_ORDER = 3
_NUM_FOLDS = 4
_STEM_BYTES = (6, 4)
_PHRASE_WORDS, _PICKS = 4, 3

# Smaller frequency ratios reflect differences in language and topic mix between the classes.
_MIN_RATE_RATIO = 8

# Reserved symbol IDs for shared words and start-of-text padding. IDs for discriminative terms follow.
_SHARED, _START, _FIRST_TERM = 0, 1, 2
_NO_TERMS = pd.Series(np.zeros(0), np.zeros(0, np.int64))


@dataclass(frozen=True)
class Vocabulary:
    """Discriminative terms (words and stems) and bigrams, as absolute log rate ratios indexed by hash."""

    terms: pd.Series
    pairs: pd.Series

    @property
    def size(self) -> int:
        """The number of symbols. Each bigram uses two, one per word."""
        return _FIRST_TERM + len(self.terms) + 2 * len(self.pairs)

    def symbols(self, words: Words) -> np.ndarray:
        """Map each word to the symbol of its most discriminative form. Ties go to the shortest, most general form."""
        forms = _hash_word_forms(words)
        term_scores = np.append(self.terms.to_numpy(), -1)
        symbols = np.full(len(words.starts), _SHARED)
        best_scores = np.zeros(len(words.starts))
        for form in forms:
            term_ids = self.terms.index.get_indexer(form.view(np.int64))
            indices = np.flatnonzero(term_scores[term_ids] >= best_scores)
            symbols[indices], best_scores[indices] = (
                _FIRST_TERM + term_ids[indices],
                term_scores[term_ids[indices]],
            )
        indices, hashes = _find_neutral_bigrams(words, forms[0], symbols)
        pair_ids = self.pairs.index.get_indexer(hashes.view(np.int64))
        indices = indices[pair_ids >= 0]
        first_symbols = _FIRST_TERM + len(self.terms) + 2 * pair_ids[pair_ids >= 0]
        symbols[indices], symbols[indices + 1] = first_symbols, first_symbols + 1
        return symbols


class ClassModels:
    """One language model per class, built from distinct ``ngrams`` and their ``counts``, indexed by (n-gram, label)."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, vocab_size: int):
        pooled = ngrams[counts.any(axis=1)]
        backoff = continuation_probabilities(pooled, vocab_size)
        self._seen = np.bincount(pooled % vocab_size, minlength=vocab_size) > 0
        self._models = [
            KneserNey(ngrams[freqs > 0], freqs[freqs > 0], _NGRAM_ORDER, backoff)
            for freqs in counts.T
        ]

    def log_likelihoods(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> list[np.ndarray]:
        """Return each text's mean log-probability per word under the ordinary and toxic models."""
        ngrams = _encode_ngrams(
            np.where(self._seen[symbols], symbols, _SHARED), offsets, len(self._seen)
        )
        codes, uniques = pd.factorize(ngrams)
        lengths = np.maximum(np.diff(offsets), 1)
        return [
            sum_segments(np.log(model.probabilities(uniques))[codes], offsets) / lengths
            for model in self._models
        ]


@dataclass(frozen=True)
class Calibration:
    """Maps log-likelihood ratios to probabilities. Ratios far beyond ``scale``, from very short texts, are damped."""

    scale: float
    slope: float
    intercept: float

    def probability(self, ratios: np.ndarray) -> np.ndarray:
        """Return the probability of a toxic label for each log-likelihood ratio."""
        return sigmoid(self.slope * np.arcsinh(ratios / self.scale) + self.intercept)


@dataclass(frozen=True)
class ToxicityModel:
    """The fitted model returned by :func:`fit_toxicity`."""

    vocabulary: Vocabulary
    classes: ClassModels
    calibration: Calibration


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_per_class: int = 20_000,
    significance: float = 20.0,
    max_terms: int = 50_000,
    max_grams: int = 500_000,
) -> ToxicityModel:
    """Fit a model on ``labels`` (``doc_id``, ``label``: 1 is toxic), with at most ``sample_per_class`` texts per class.

    A term is discriminative if its likelihood-ratio statistic reaches ``significance``; 20 corresponds to a false
    positive rate of 1 in 100,000. Counts are aggregated in Spark. The model keeps the top ``max_terms`` terms, as many
    bigrams, and their ``max_grams`` most frequent trigrams, which bounds the data sent to the executors.

    Duplicates and near-duplicates of a text count roughly once; otherwise all its words would look discriminative.
    If only one class has examples, every text with words is assigned to it. With no examples, every score is 0.
    """
    texts = _drop_near_duplicates(sample_labelled_texts(docs, labels, sample_per_class))
    sample = texts.withColumn("fold", F.pmod(F.xxhash64("text"), _NUM_FOLDS))
    unigrams = Vocabulary(
        _select_discriminative_terms(
            _count_terms_by_class(sample, None), significance, max_terms
        ),
        _NO_TERMS,
    )
    vocabulary = Vocabulary(
        unigrams.terms,
        _select_discriminative_terms(
            _count_terms_by_class(sample, unigrams), significance, max_terms
        ),
    )

    ngrams, counts = _count_ngrams(sample, vocabulary, max_grams)
    total_counts = counts.sum(axis=1)
    fold_models = [
        ClassModels(ngrams, total_counts - counts[:, fold], vocabulary.size)
        for fold in range(_NUM_FOLDS)
    ]
    calibration = _calibrate(_out_of_fold_ratios(sample, vocabulary, fold_models))
    return ToxicityModel(
        vocabulary, ClassModels(ngrams, total_counts, vocabulary.size), calibration
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` struct column with a ``score`` in [0, 1] and both models' per-word log-likelihoods.

    The score depends only on the row's full ``text``, so duplicate rows and ties get equal scores. Texts that are null
    or have no words score 0. Other columns are unchanged, including nulls; an existing ``toxicity`` is overwritten.
    """

    def score_texts(texts: pa.Array) -> pa.Array:
        words = tokenize_alphanumeric(texts)
        ordinary, toxic = model.classes.log_likelihoods(
            model.vocabulary.symbols(words), words.bounds
        )
        scores = np.where(
            np.diff(words.bounds) > 0,
            model.calibration.probability(toxic - ordinary),
            0.0,
        )
        return to_struct_array(
            score=scores, toxic_log_likelihood=toxic, ordinary_log_likelihood=ordinary
        )

    return docs.withColumn("toxicity", apply_text_udf(score_texts, TOXICITY_TYPE))


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Drop each text that shares a MinHash value with a text of the same class that has a smaller row hash."""

    def compute_minhashes(texts: pa.Array) -> pa.Array:
        words = tokenize_alphanumeric(texts)
        shingles = np.split(
            shingle_hashes(words.hashes(), _PHRASE_WORDS), words.bounds[1:-1]
        )
        permuted = (
            mix64(
                doc[: 1 - _PHRASE_WORDS] + np.arange(_PICKS, dtype=np.uint64)[:, None]
            )
            for doc in shingles
        )
        return pa.array(
            [doc.min(axis=1).view(np.int64) if doc.size else [] for doc in permuted],
            pa.list_(pa.int64()),
        )

    hashed = sample.withColumn("draw", F.xxhash64("label", "text"))
    signature = apply_text_udf(compute_minhashes, pa.list_(pa.int64()))
    minhashes = hashed.select("label", "draw", F.explode_outer(signature).alias("pick"))
    is_duplicate = F.col("pick").isNotNull() & (
        F.col("draw") > F.min("draw").over(Window.partitionBy("label", "pick"))
    )
    duplicates = materialize(
        minhashes.withColumn("is_beaten", is_duplicate)
        .where("is_beaten")
        .select("draw")
    )
    # Safe to broadcast: the sample size is bounded, so the number of duplicates is too.
    return hashed.join(F.broadcast(duplicates), "draw", "left_anti").drop("draw")


def _hash_word_forms(words: Words) -> list[np.ndarray]:
    """Return the hashes of the full words, followed by those of progressively shorter stems."""
    return [words.hashes(first_bytes) for first_bytes in (None, *_STEM_BYTES)]


def _find_neutral_bigrams(
    words: Words, hashes: np.ndarray, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and hashes of bigrams in which neither word is discriminative on its own."""
    is_shared = symbols == _SHARED
    indices = np.flatnonzero(
        is_shared & np.roll(is_shared, -1) & (words.words_left() >= 2)
    )
    return indices, shingle_hashes(hashes, 2)[indices]


def _encode_ngrams(symbols: np.ndarray, offsets: np.ndarray, base: int) -> np.ndarray:
    """Encode the n-gram ending at each word as an integer in the given ``base``."""
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    ngrams, shifted = symbols.copy(), symbols
    for lag in range(1, _NGRAM_ORDER):
        shifted = np.roll(shifted, 1)
        shifted[text_starts] = _START
        ngrams += shifted * base**lag
    return ngrams


def _count_terms_by_class(
    sample: DataFrame, vocabulary: Vocabulary | None
) -> DataFrame:
    """Return ``ordinary`` and ``toxic`` counts per ``term``: words and stems, or neutral bigrams given ``vocabulary``.

    Each word or bigram counts once per text. The row with a null term holds the totals over all terms.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, 2 * CHUNK_BYTES):
            words = tokenize_alphanumeric(chunk["text"])
            forms = _hash_word_forms(words)
            text_ids = words.owners()
            if vocabulary is None:
                indices = np.tile(np.arange(len(text_ids)), len(forms))
                terms = np.concatenate(forms)
            else:
                indices, terms = _find_neutral_bigrams(
                    words, forms[0], vocabulary.symbols(words)
                )
            is_first_occurrence = ~pd.Index(
                terms ^ mix64(forms[0] + text_ids.view(np.uint64))[indices]
            ).duplicated()
            codes, uniques = pd.factorize(terms[is_first_occurrence].view(np.int64))
            bins = (
                2 * codes
                + chunk["label"].to_numpy()[text_ids[indices[is_first_occurrence]]]
            )
            counts = np.bincount(bins, minlength=2 * len(uniques)).reshape(-1, 2)
            for term, rows in (
                (uniques, counts),
                (pa.nulls(1, pa.int64()), counts.sum(axis=0, keepdims=True)),
            ):
                yield pa.record_batch(
                    {"term": term, "ordinary": rows[:, 0], "toxic": rows[:, 1]}
                )

    partial_counts = sample.select("text", "label").mapInArrow(
        count_partition, "term long, ordinary long, toxic long"
    )
    return partial_counts.groupBy("term").agg(
        F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")
    )


def _select_discriminative_terms(
    term_counts: DataFrame, significance: float, limit: int
) -> pd.Series:
    """Select terms whose class distribution differs significantly from the overall one (Dunning's G-test, 1993)."""
    ordinary = F.col("ordinary")
    toxic = F.col("toxic")
    with materialized(term_counts.where(ordinary + toxic > 1)) as candidates:
        totals = candidates.where(F.col("term").isNull()).first()
        if not totals or not totals.ordinary or not totals.toxic:
            return _NO_TERMS

        def g_contribution(observed: Column, class_total: int) -> Column:
            expected = (ordinary + toxic) * (
                class_total / (totals.ordinary + totals.toxic)
            )
            return F.when(
                observed > 0, 2 * observed * F.log(observed / expected)
            ).otherwise(0)

        statistic = g_contribution(ordinary, totals.ordinary) + g_contribution(
            toxic, totals.toxic
        )
        abs_log_ratio = F.abs(
            F.log((toxic + 0.5) / (ordinary + 0.5) * (totals.ordinary / totals.toxic))
        )
        selected = candidates.dropna().where(
            (statistic >= significance) & (abs_log_ratio >= math.log(_MIN_RATE_RATIO))
        )
        top_terms = selected.orderBy(statistic.desc(), "term").limit(limit)
        terms, scores = top_terms.select("term", abs_log_ratio).toArrow().columns
    return pd.Series(scores.to_numpy(), terms.to_numpy())


def _count_ngrams(
    sample: DataFrame, vocabulary: Vocabulary, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent symbol n-grams and their counts, indexed by (n-gram, fold, label)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = tokenize_alphanumeric(chunk["text"])
            ngrams = _encode_ngrams(
                vocabulary.symbols(words), words.bounds, vocabulary.size
            )
            rows = pa.table(
                {"gram": ngrams, "cell": chunk["cell"].take(words.owners())}
            )
            yield from rows.group_by(["gram", "cell"], use_threads=False).aggregate(
                [([], "count_all")]
            ).to_batches()

    keyed_texts = sample.select(
        "text", (2 * F.col("fold") + F.col("label")).alias("cell")
    )
    cell_sums = [
        F.sum(F.when(F.col("cell") == cell, F.col("count_all")).otherwise(0))
        for cell in range(2 * _NUM_FOLDS)
    ]
    table = (
        keyed_texts.mapInArrow(count_partition, "gram long, cell long, count_all long")
        .groupBy("gram")
        .agg(F.sum("count_all").alias("total"), F.array(*cell_sums).alias("counts"))
        .orderBy(F.desc("total"), "gram")
        .limit(limit)
        .toArrow()
    )
    return table["gram"].to_numpy(), table[
        "counts"
    ].combine_chunks().flatten().to_numpy().reshape(-1, _NUM_FOLDS, 2)


def _out_of_fold_ratios(
    sample: DataFrame, vocabulary: Vocabulary, fold_models: list[ClassModels]
) -> pd.DataFrame:
    """Return each sampled text's out-of-fold log-likelihood ``ratio``, with its ``label`` and ``weight``."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            for fold, models in enumerate(fold_models):
                rows = chunk.filter(chunk["fold"].to_numpy() == fold)
                words = tokenize_alphanumeric(rows["text"])
                ordinary, toxic = models.log_likelihoods(
                    vocabulary.symbols(words), words.bounds
                )
                scored = rows.select(["label", "weight"]).append_column(
                    "ratio", pa.array(toxic - ordinary)
                )
                yield scored.filter(np.diff(words.bounds) > 0)

    ratios = sample.mapInArrow(
        score_partition, "label int, weight double, ratio double"
    ).toArrow()
    return ratios.to_pandas().sort_values(["label", "ratio"])


def _calibrate(examples: pd.DataFrame) -> Calibration:
    """Fit Platt scaling (Platt, 1999). Label smoothing keeps the fit finite when the classes are separable."""
    labels, weights, ratios = (
        examples[name].to_numpy() for name in ("label", "weight", "ratio")
    )
    num_ordinary, num_toxic = np.bincount(labels, minlength=2)
    if not num_ordinary or not num_toxic:
        return Calibration(1.0, 0.0, np.inf if num_toxic else -np.inf)
    scale = float(np.median(np.abs(ratios))) or 1.0
    inputs = np.stack([np.arcsinh(ratios / scale), np.ones(len(ratios))], axis=1)
    targets = np.where(
        labels == 1, (num_toxic + 1) / (num_toxic + 2), 1 / (num_ordinary + 2)
    )
    norm_weights = weights / weights.sum()

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = inputs @ params
        return (
            norm_weights @ (np.logaddexp(0, logits) - targets * logits),
            (norm_weights * (sigmoid(logits) - targets)) @ inputs,
        )

    return Calibration(scale, *minimize(loss_and_gradient, np.zeros(2)))
