"""Tests for pattern-based and novelty-based secret detection. All keys, tokens and passwords here are fake."""

import random
import re
import string

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimtide.llm.secret_scan import (
    PATTERN_KINDS,
    SecretScanner,
    build_identifier_dictionary,
    mask_secrets,
    with_secrets,
)
from tests.helpers import rows
from tests.llm.corpus import documents, make_edge_case_documents

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FRAGMENTS = [
    "token",
    "API_Key",
    "paſſwd",
    "to\u212aen",
    "=",
    " : ",
    '"',
    " ",
    "\U0001f600",
]
FRAGMENTS += ["abc", "0" * 11, "AKIA", "Z" * 8]


def generate_random_string(
    length, seed=0, alphabet=string.ascii_letters + string.digits
):
    return "".join(random.Random(seed).choices(alphabet, k=length))


@pytest.fixture(scope="module")
def dictionary(spark):
    return build_identifier_dictionary(documents(spark, []))


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_pattern_findings_are_leftmost_matches_meeting_min_length(text):
    expected = [
        (match.start(), 0, match.end())
        for match in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(match[2]) >= 6
    ]
    for kind, pattern, min_length in ((1, "AKIA[A-Z0-9]+", 20), (2, "[0-9a-f]+", 24)):
        expected += [
            (match.start(), kind, match.end())
            for match in re.finditer(pattern, text)
            if len(match[0]) >= min_length
        ]
    findings = [
        secret
        for *_, secrets in SecretScanner(b"any words").scan_all(pa.array([text]))
        for secret in secrets
    ]
    pattern_findings = [
        (start, PATTERN_KINDS.index(kind), end)
        for kind, start, end, _ in findings
        if kind != "novel"
    ]
    assert pattern_findings == sorted(expected)


@pytest.mark.parametrize(
    "form",
    [
        "Authorization: Bearer {}",
        "db://admin:{}@host",
        "signing key is\n  {}",
        "auth({})",
    ],
)
def test_random_strings_in_sensitive_context_are_flagged_as_novel(dictionary, form):
    for seed, length in enumerate([20, 24, 32, 40, 64, 200]):
        value = generate_random_string(length, seed)
        text = f"é {form.format(value)} and again {value}"
        secret, *_ = SecretScanner(dictionary).scan(text)
        assert (secret.kind, text[secret.start : secret.end]) == ("novel", value)


@pytest.mark.parametrize(
    "text",
    [
        "key = get_authentication_token_provider()",
        "credentials from /local/application/credentials.json",
        "auth: DEFAULT_SECRET_MANAGER_CLIENT",
        f"class {generate_random_string(24)}: pass\nkey = new_{generate_random_string(24)}_client",
        f"the checksum is {generate_random_string(40)}",
        'signing_key = "${vault[env].value}"',
    ],
)
def test_ignores_identifiers_and_strings_outside_sensitive_context(dictionary, text):
    assert SecretScanner(dictionary).scan(text) == []


@pytest.mark.parametrize("wrap", ["\n", "\r\n    ", "\\n", '" +\n    "'])
def test_masks_multiline_key_and_preserves_trailing_text(spark, dictionary, wrap):
    lines = [generate_random_string(64, seed) for seed in range(25)]
    checksum = generate_random_string(40, seed=99)
    text = f"signing key:{wrap}{wrap.join(lines)}\nDATABASE_CONNECTION_TIMEOUT\nand the checksum is {checksum}"
    ((masked,),) = rows(mask_secrets(documents(spark, [text]), dictionary), "text")
    assert not any(
        line[offset : offset + 8] in masked
        for line in lines
        for offset in range(0, 64, 8)
    )
    assert masked.endswith(
        f"\nDATABASE_CONNECTION_TIMEOUT\nand the checksum is {checksum}"
    )


@pytest.mark.parametrize("password", ["x9$kL!2m#Qz8&vR4?w", "hT7qzW2p@9Kv^m4%Yd!c"])
def test_quoted_password_with_special_characters_is_fully_masked(
    spark, dictionary, password
):
    masked_df = mask_secrets(
        documents(spark, [f'db_password = "{password}" # set by hand']), dictionary
    )
    assert rows(masked_df, "text") == [('db_password = "[REDACTED]" # set by hand',)]


def test_scan_does_not_hang_on_long_run_of_dots(dictionary):
    assert SecretScanner(dictionary).scan("key" + "." * 500_000) == []


def test_dictionary_includes_corpus_identifiers_and_excludes_secrets(spark, dictionary):
    secret = generate_random_string(30, alphabet="jkqvwxyz")
    identifier = "QzvxkwJyqzzxWvkkjq"
    corpus_dictionary = build_identifier_dictionary(
        documents(spark, [f"key {identifier} {secret} {i}" for i in range(3)])
    )
    assert (
        b"Qzvxkw" in corpus_dictionary and secret[:8].encode() not in corpus_dictionary
    )
    assert [
        len(SecretScanner(words).scan(f"key {identifier}"))
        for words in (dictionary, corpus_dictionary)
    ] == [1, 0]


def test_masking_removes_all_secrets_and_preserves_other_text(spark, dictionary):
    expected_by_input = {
        f'é token = "{"0f" * 20}" end': 'é token = "[REDACTED]" end',
        f"AKIA{'Z' * 16}, Bearer {generate_random_string(32)}.": "[REDACTED], Bearer [REDACTED].",
        "password: short": "password: short",
    }
    masked_df = mask_secrets(documents(spark, expected_by_input), dictionary)
    assert rows(masked_df, "doc_id", "text") == list(
        enumerate(expected_by_input.values())
    )
    assert (
        with_secrets(masked_df, dictionary).filter(F.size("secrets") > 0).count() == 0
    )


def test_edge_case_rows_have_no_secrets_and_are_unchanged(spark):
    edge_case_df = make_edge_case_documents(spark)
    dictionary = build_identifier_dictionary(edge_case_df)
    assert (
        rows(with_secrets(edge_case_df, dictionary), F.size("secrets")) == [(0,)] * 11
    )
    assert rows(mask_secrets(edge_case_df, dictionary)) == rows(edge_case_df)
    trailing_secret_df = documents(spark, ["é " * 700_000 + "secret=abcdef"])
    findings = rows(
        with_secrets(trailing_secret_df, dictionary).select(F.inline("secrets"))
    )
    assert findings == [("assign", 1_400_000, 1_400_013, 1_400_007)]
