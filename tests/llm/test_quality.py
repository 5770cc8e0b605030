"""Test the conditional random field against exhaustive enumeration, and quality scoring on held-out texts."""

from itertools import product

import numpy as np
import pytest

from claimtide.llm.crf import ChainCrf, negative_log_likelihood
from claimtide.llm.quality import fit_quality, filter_by_quality, with_quality
from claimtide.llm.samples import sample_labelled_texts
from tests.helpers import rows
from tests.llm.corpus import (
    TextGenerator,
    documents,
    make_labels_df,
    make_edge_case_documents,
)

BOUNDS = np.array([0, 1, 6, 9])


def generate_low_quality_text(generator, num_lines=4):
    """Generate synthetic spam, navigation menus or repeated words."""
    corrupt_word = generator.random.choice(
        [lambda word: f"{word.upper()}!!", "{} |".format, lambda word: f"{word} " * 6]
    )
    return "\n".join(
        " ".join(map(corrupt_word, generator.words(15))) for _ in range(num_lines)
    )


def make_examples(count, seed):
    generator = TextGenerator(seed=seed)
    return [
        (generator.prose(), 1) if i % 4 else (generate_low_quality_text(generator), 0)
        for i in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*make_examples(160, seed=1), (None, 0), ("", None))
    return fit_quality(
        documents(spark, texts), make_labels_df(spark, enumerate(labels))
    )


def test_marginals_and_likelihood_match_exhaustive_enumeration():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(9, 3))
    parameters = rng.normal(size=7)
    weights = parameters[:3]
    transitions = parameters[3:].reshape(2, 2)
    labellings = np.array(list(product([0, 1], repeat=9)))
    successors = np.delete(np.arange(9), BOUNDS[:-1])
    transition_scores = transitions[
        labellings[:, successors - 1], labellings[:, successors]
    ]
    probs = np.exp(labellings @ features @ weights + transition_scores.sum(axis=1))
    probs /= probs.sum()
    assert ChainCrf(weights, 0.0, transitions).marginals(
        features, BOUNDS
    ) == pytest.approx(probs @ labellings)
    loss, _ = negative_log_likelihood(parameters, features, labellings[77], BOUNDS)
    assert loss == pytest.approx(-np.log(probs[77]))


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    data = (rng.normal(size=(9, 3)), rng.integers(2, size=9), BOUNDS)
    parameters = rng.normal(size=7)
    loss, gradient = negative_log_likelihood(parameters, *data)
    numerical_gradient = [
        (negative_log_likelihood(parameters + step, *data)[0] - loss) / 1e-7
        for step in 1e-7 * np.eye(7)
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-4)


def test_classifies_held_out_documents(spark, model):
    texts, labels = zip(*make_examples(100, seed=2))
    actual = rows(filter_by_quality(documents(spark, texts), model), "doc_id")
    assert actual == [(doc_id,) for doc_id, label in enumerate(labels) if label]


def test_lines_are_scored_individually_and_weighted_by_length(spark, model):
    generator = TextGenerator(seed=3)
    text = f"{generator.prose(3)}\n{generate_low_quality_text(generator, 3)}\n{generator.prose(3)}"
    ((score, line_scores),) = (
        with_quality(documents(spark, [text]), model).select("quality.*").collect()
    )
    assert [round(line_score) for line_score in line_scores] == [
        1,
        1,
        1,
        0,
        0,
        0,
        1,
        1,
        1,
    ]
    assert score == pytest.approx(
        np.average(
            line_scores,
            weights=[len(line.replace(" ", "")) for line in text.split("\n")],
        )
    )


def test_scores_edge_case_rows(spark, model):
    edge_case_df = make_edge_case_documents(spark)
    scored = rows(with_quality(edge_case_df, model), "doc_id", "quality.score")
    assert [score for doc_id, score in scored if doc_id in (0, 1, 2)] == [0, 0, 0]
    assert all(score > 0.9 for doc_id, score in scored if doc_id in (None, 3, 5, 6))
    filtered_df = filter_by_quality(edge_case_df, model)
    assert filtered_df.columns == edge_case_df.columns and filtered_df.count() == sum(
        score >= 0.5 for _, score in scored
    )
    assert with_quality(documents(spark, []), model).count() == 0


def test_keeps_all_non_empty_texts_when_fitted_without_labels(spark):
    docs_df = documents(spark, ["any text", "$$$ ###\n|||", None])
    assert rows(
        filter_by_quality(docs_df, fit_quality(docs_df, make_labels_df(spark, []))),
        "doc_id",
    ) == [(0,), (1,)]


def test_sample_is_capped_per_class_with_inverse_probability_weights(spark):
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id < 5)) for doc_id in range(1005)]
    )
    sample_df = sample_labelled_texts(
        documents(spark, map(str, range(1005))), labels_df, per_class=10
    )
    assert rows(sample_df.groupBy("label", "weight").count()) == [
        (0, 100, 10),
        (1, 1, 5),
    ]
