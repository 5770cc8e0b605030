"""Tests for the vectorized tokenizer against a regex reference implementation."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimtide.llm.batches import chunk_slices, apply_text_udf
from claimtide.llm.words import (
    tokenize_alphanumeric,
    shingle_hashes,
    normalize_whitespace,
    tokenize_whitespace,
)
from tests.helpers import rows
from tests.llm.corpus import words_of


def decode_words(words):
    decoded = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    return [decoded[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbÉé \t\n\x0b\x00\u00a0\U0001f600", max_size=40), max_size=6))
def test_words_and_hashes_match_regex_tokenizer(texts):
    words = tokenize_whitespace(pa.array(["sliced off", *texts])[1:])
    expected = [words_of(text) for text in texts]
    assert decode_words(words) == decode_words(normalize_whitespace(words)) == expected
    flat_words = [word for doc_words in expected for word in doc_words]
    assert (
        len(set(zip(flat_words, words.hashes())))
        == len(set(flat_words))
        == len(set(words.hashes()))
    )
    assert normalize_whitespace(words).data.tobytes().decode().rstrip(" ") == " ".join(
        flat_words
    )


def test_alphanumeric_tokenizer_ignores_case_and_punctuation():
    texts = pa.array(["“Élan”—R2d2,\u00a0¿qué?", "..."])
    assert decode_words(tokenize_alphanumeric(texts)) == [["élan", "r2d2", "qué"], []]
    assert decode_words(tokenize_alphanumeric(texts, digits=False)) == [
        ["élan", "r", "d", "qué"],
        [],
    ]


def test_long_word_hashes_depend_on_every_byte():
    variants = ["x" * i + "y" + "x" * (39 - i) for i in range(40)] + [
        "a" * 8 + "b" * 8,
        "b" * 8 + "a" * 8,
    ]
    words = tokenize_whitespace(pa.array(variants))
    assert len(set(words.hashes())) == len(variants)
    assert len(set(words.hashes(first_bytes=4))) == 7


def test_shingle_hashes_depend_on_word_order():
    shingles = shingle_hashes(
        tokenize_whitespace(pa.array(["a b a b b a"])).hashes(), 2
    )[:5]
    assert (
        np.unique(shingles, return_counts=True)[1].tolist().count(2) == 2
        and shingles[0] != shingles[1]
    )


def test_chunks_cover_all_texts_without_splitting_any():
    texts = pa.array(["", "a" * 50, "b", "c", "d" * 9])
    assert [
        text for chunk in chunk_slices(texts, 10) for text in texts[chunk].to_pylist()
    ] == texts.to_pylist()


def test_text_udf_handles_invalid_utf8(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    invalid_df = spark.range(1).select(
        F.unhex(F.lit("41ff2042")).cast("string").alias("text")
    )
    word_count = apply_text_udf(
        lambda texts: pa.array(np.diff(tokenize_alphanumeric(texts).bounds)), pa.int64()
    )
    assert rows(invalid_df.select(word_count)) == [(2,)]
