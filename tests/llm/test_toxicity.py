"""Tests for Kneser-Ney smoothing against its definition and for the toxicity classifier on held-out texts."""

from collections import Counter
from itertools import product

import numpy as np
import pytest

from claimtide.llm.kneser_ney import DISCOUNT, KneserNey, continuation_probabilities
from claimtide.llm.toxicity import fit_toxicity, with_toxicity
from tests.helpers import rows
from tests.llm.corpus import (
    TextGenerator,
    documents,
    make_labels_df,
    make_edge_case_documents,
)

# Synthetic insults. The last is toxic only as a bigram.
INSULTS = ["blorgish", "zumpface", "quux off"]


def make_examples(count, seed):
    """Yield (text, label) pairs, with every fourth example toxic."""
    generator = TextGenerator(seed=seed)
    for i in range(count):
        words = ["quux", *generator.words(80), "off", *generator.words(20)]
        for _ in range(2 * (i % 4 == 0)):
            words.insert(generator.random.randrange(len(words)), INSULTS[i % 3])
        yield " ".join(words), int(i % 4 == 0)


def fit_model(spark, examples, **options):
    texts, labels = zip(*examples) if examples else ((), ())
    return fit_toxicity(
        documents(spark, texts),
        make_labels_df(spark, [*enumerate(labels), (None, 1), (0, None)]),
        **options,
    )


def score_texts(spark, model, texts):
    return [
        score
        for _, score in rows(
            with_toxicity(documents(spark, texts), model), "doc_id", "toxicity.score"
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    generator = TextGenerator(seed=7)
    toxic_text = f"harmless teapot {generator.line(100)} blorgish zumpface"
    near_duplicates = [(f"{toxic_text} {generator.line(2)}", 1) for _ in range(100)]
    return fit_model(spark, [*make_examples(400, seed=1), *near_duplicates])


def test_kneser_ney_matches_recursive_definition():
    vocab_size = 5
    sequence = np.random.default_rng(0).choice(4, 60, p=[0.6, 0.2, 0.15, 0.05]).tolist()
    ngram_counts = {3: Counter(zip(sequence, sequence[1:], sequence[2:]))}
    for order in (2, 1):
        ngram_counts[order] = Counter(ngram[1:] for ngram in ngram_counts[order + 1])
    trigram_ids = np.array(list(ngram_counts[3])) @ [vocab_size**2, vocab_size, 1]
    backoff = continuation_probabilities(trigram_ids, vocab_size)

    def compute_reference_prob(ngram):
        lower_order_prob = (
            compute_reference_prob(ngram[1:]) if len(ngram) > 1 else backoff[ngram[0]]
        )
        context_counts = [
            count
            for other, count in ngram_counts[len(ngram)].items()
            if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return lower_order_prob
        return (
            max(ngram_counts[len(ngram)][ngram] - DISCOUNT, 0)
            + DISCOUNT * len(context_counts) * lower_order_prob
        ) / sum(context_counts)

    actual = KneserNey(
        trigram_ids, np.array(list(ngram_counts[3].values())), 3, backoff
    ).probabilities(np.arange(vocab_size**3))
    assert actual == pytest.approx(
        [
            compute_reference_prob(ngram)
            for ngram in product(range(vocab_size), repeat=3)
        ]
    )
    assert (
        actual.reshape(-1, vocab_size).sum(axis=1) == pytest.approx(1)
        and actual.min() > 0
    )


def test_classifies_held_out_texts_correctly(spark, model):
    texts, labels = zip(*make_examples(200, seed=2))
    assert [int(score >= 0.3) for score in score_texts(spark, model, texts)] == list(
        labels
    )


def test_detection_is_robust_to_case_punctuation_and_suffixes(spark, model):
    clean_text = TextGenerator(seed=3).line(40)
    scores = score_texts(
        spark,
        model,
        [
            f"{clean_text} {phrase}"
            for phrase in ("BLORGISH!!!", "zumpfaces", "Quux, off", "off quux")
        ],
    )
    assert [score >= 0.3 for score in scores] == [True, True, True, False]


def test_benign_words_from_toxic_near_duplicates_are_not_flagged(spark, model):
    assert score_texts(spark, model, ["harmless teapot"])[0] < 0.3


def test_edge_case_rows_get_valid_scores(spark, model):
    scored = rows(
        with_toxicity(make_edge_case_documents(spark), model),
        "doc_id",
        "toxicity.score",
        "score",
    )
    assert [row[1] for row in scored if row[0] in (0, 1, 2)] == [0, 0, 0]
    assert len(scored) == 11 and all(
        0 <= score < 0.3 and passthrough == "mine" for _, score, passthrough in scored
    )
    assert len({row for row in scored if row[0] == 5}) == 1
    assert score_texts(spark, model, []) == []


@pytest.mark.parametrize(
    ("pairs", "wanted"), [([], 0), ([("some words", 1), (None, 1)], 1)]
)
def test_empty_or_single_class_training_set_gives_constant_score(spark, pairs, wanted):
    assert score_texts(spark, fit_model(spark, pairs), ["other words", ""]) == [
        wanted,
        0,
    ]
