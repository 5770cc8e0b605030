"""Test cross-parsing against substring search, and language predictions on held-out texts."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimtide.llm.language_id import fit_languages, with_language
from claimtide.llm.suffix_automaton import PhraseCounter, build_suffix_automaton
from tests.helpers import rows
from tests.llm.corpus import (
    SYLLABLES,
    TextGenerator,
    documents,
    make_edge_case_documents,
)

NOTICE = TextGenerator("north", seed=5).line(200)


def make_examples(count, seed, lines=4):
    generators = {lang: TextGenerator(lang, seed) for lang in SYLLABLES}
    return [
        (doc_id, generators[lang].prose(lines), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * count)
    ]


def predict_languages(docs_df, languages):
    return rows(
        with_language(docs_df, languages), "doc_id", "language.lang", "language.score"
    )


@pytest.fixture(scope="module")
def languages(spark):
    """Fit language models on examples where every non-"north" text ends with boilerplate in "north"."""
    examples = [
        (doc_id, text + f"\n{NOTICE}" * (lang != "north"), lang)
        for doc_id, text, lang in make_examples(20, seed=1)
    ]
    return fit_languages(
        documents(
            spark,
            [*examples, (90, None, "west"), (91, "123", "west"), (92, "abc", None)],
        )
    )


@settings(deadline=None, database=None)
@given(st.text("abc", max_size=40), st.text("abcd", max_size=30))
def test_phrase_count_matches_greedy_longest_match_parsing(reference, text):
    phrase_count, remaining = 0, text
    while remaining:
        remaining = remaining[
            max(
                length
                for length in range(len(remaining) + 1)
                if remaining[:length] in reference
            )
            or 1 :
        ]
        phrase_count += 1
    transitions = build_suffix_automaton(reference.encode())
    padded_bytes = np.frombuffer(text.encode().ljust(32, b"\0"), np.uint8)[:, None]
    assert PhraseCounter.of(transitions).count(padded_bytes) == [phrase_count]
    assert len(transitions) <= 3 * len(reference)


def test_predicts_language_of_held_out_texts(spark, languages):
    held_out = make_examples(30, seed=2, lines=1)
    predictions = predict_languages(
        documents(spark, [(doc_id, text.upper()) for doc_id, text, _ in held_out]),
        languages,
    )
    assert [lang for _, lang, _ in predictions] == [lang for *_, lang in held_out]
    assert all(0.9 < score <= 1 for *_, score in predictions)
    assert [language.name for language in languages] == sorted(SYLLABLES)


def test_prediction_uses_full_text_and_training_ignores_boilerplate(spark, languages):
    mostly_southern = (
        f"{TextGenerator('north').prose(30)} {TextGenerator('south').prose(200)}"
    )
    predictions = predict_languages(
        documents(spark, [mostly_southern, NOTICE]), languages
    )
    assert [lang for _, lang, _ in predictions] == ["south", "north"]


def test_foreign_script_quote_does_not_change_prediction(spark, languages):
    text_with_quote = (
        f"{TextGenerator('north').line(300)} {TextGenerator('east').line(100)}"
    )
    assert (
        predict_languages(documents(spark, [text_with_quote]), languages)[0][1]
        == "north"
    )


def test_samples_are_bounded_and_ties_break_alphabetically(spark):
    text = TextGenerator().prose(50)
    identical_models = fit_languages(
        documents(spark, [(0, text, "b"), (1, text, "a")]), total_bytes=600
    )
    assert [language.sample_bytes for language in identical_models] == [300, 300]
    assert predict_languages(documents(spark, [text]), identical_models) == [
        (0, "a", 0.5)
    ]


def test_predicts_language_or_undetermined_for_edge_case_rows(spark, languages):
    predictions = predict_languages(make_edge_case_documents(spark), languages)
    assert [row for row in predictions if row[1] == "und"] == [
        (0, "und", 0),
        (1, "und", 0),
        (2, "und", 0),
    ]
    assert [lang for doc_id, lang, _ in predictions if doc_id in (None, 3, 5, 6)] == [
        "north"
    ] * 6
    assert predict_languages(documents(spark, ["42 — \U0001f600"]), languages) == [
        (0, "und", 0)
    ]
    assert predict_languages(
        documents(spark, ["text"]), fit_languages(documents(spark, []))
    ) == [(0, "und", 0)]
