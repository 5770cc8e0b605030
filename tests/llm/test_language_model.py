"""Test GRU invariants, and document scores against unigram counts."""

import math
from collections import Counter

import numpy as np
import pytest

from claimtide.llm.gru import Network
from claimtide.llm.language_model import (
    TrainingConfig,
    fit_language_model,
    score_documents,
)
from tests.helpers import sort_rows, rows
from tests.llm.corpus import (
    TextGenerator,
    documents,
    make_edge_case_documents,
    make_edge_case_records,
    words_of,
)

NETWORK = Network(hidden=3, class_bounds=np.array([0, 1, 3, 7]))
END = None


@pytest.fixture(scope="module")
def parameters():
    return np.random.default_rng(0).normal(
        size=len(NETWORK.initial(np.full(7, 1 / 7), seed=0))
    )


def log_probability(parameters, symbols):
    return NETWORK.log_probabilities(
        parameters, np.array(symbols), np.array([0, len(symbols)])
    )[0]


def generate_phrases(count, seed):
    """Generate texts in which each random word determines the next two words."""
    rng = TextGenerator(seed=seed).random
    return [
        " ".join(f"{word} {word}-a {word}-b" for word in rng.choices("uvwxyz", k=60))
        for _ in range(count)
    ]


def test_next_symbol_probabilities_sum_to_one(parameters):
    prefix = np.random.default_rng(1).integers(7, size=70).tolist()
    log_probs = [log_probability(parameters, [*prefix, symbol]) for symbol in range(7)]
    assert np.logaddexp.reduce(log_probs) == pytest.approx(
        log_probability(parameters, prefix)
    )


def test_scores_are_independent_of_batching_and_windowing(parameters):
    rng = np.random.default_rng(2)
    texts = [rng.integers(7, size=size) for size in (1, 700, 33, 5, 260, 64, 1)]
    batch_scores = NETWORK.log_probabilities(
        parameters, np.concatenate(texts), np.cumsum([0, *map(len, texts)])
    )
    assert batch_scores == pytest.approx(
        [log_probability(parameters, text) for text in texts]
    )


def test_backpropagation_matches_finite_differences(parameters):
    symbols = np.random.default_rng(3).integers(7, size=11)
    bounds = np.array([0, 2, 6, 11])
    padded = (
        np.append(values, NETWORK.start).reshape(2, 6).T
        for values in (NETWORK.inputs(symbols, bounds), symbols)
    )
    gradient, _ = NETWORK.gradient(parameters, *padded, np.zeros((3, 2)))

    def loss(params):
        return -NETWORK.log_probabilities(params, symbols, bounds).sum() / len(symbols)

    numerical_gradient = [
        (loss(parameters + step) - loss(parameters - step)) / 2e-6
        for step in 1e-6 * np.eye(len(parameters))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


@pytest.mark.parametrize("common_tokens", [5, 250_000])
def test_counts_and_base_scores_match_unigram_reference(spark, common_tokens):
    train_texts = [
        *(TextGenerator(seed=seed).prose() for seed in range(40)),
        None,
        "É é \x00",
    ]
    model = fit_language_model(
        documents(spark, train_texts),
        TrainingConfig(own_symbols=5, phases=0),
        common_tokens,
    )
    counts = Counter(token for text in train_texts for token in [*words_of(text), END])
    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))

    def build_expected_row(doc_id, text, *_):
        tokens = [*words_of(text), END]
        log_probs = [
            math.log10(
                (counts[token] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))
            )
            for token in tokens
        ]
        return (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            sum(log_probs),
        )

    actual = rows(score_documents(make_edge_case_documents(spark), model))
    expected = sort_rows(build_expected_row(*row) for row in make_edge_case_records())
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-10
    )
    # The untrained network differs from the unigram model only by the mass its groups reserve for unknown tokens.
    log_mass_ratio = math.log10(
        model.masses.sum() / (counts.total() + 0.5 * (len(counts) + 1))
    )
    assert [row[4] for row in actual] == pytest.approx(
        [row[3] - row[1] * log_mass_ratio for row in actual], rel=1e-5
    )


def test_model_learns_word_order_unlike_unigram_baseline(spark):
    model = fit_language_model(documents(spark, generate_phrases(300, seed=1)))
    (held_out,) = generate_phrases(1, seed=2)
    reversed_text = " ".join(reversed(held_out.split()))
    original_row, reversed_row = (
        score_documents(documents(spark, [held_out, reversed_text]), model)
        .orderBy("doc_id")
        .collect()
    )
    assert original_row.base_score == pytest.approx(reversed_row.base_score)
    assert reversed_row.score < original_row.base_score < 2.5 * original_row.score < 0


def test_handles_empty_training_set(spark):
    model = fit_language_model(documents(spark, []))
    ((*base_fields, score),) = rows(
        score_documents(documents(spark, ["two words"]), model)
    )
    assert base_fields == [0, 3, 0, 0] and -10 < score < 0
