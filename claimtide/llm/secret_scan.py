"""Detect and mask credentials in text.

Three regexes match well-known formats. Other secrets are detected by compression-based novelty: identifiers, paths
and phrases consist of substrings found in nearby code or in common use, while generated keys don't. Each long string
in a sensitive context is appended to its surrounding text and compressed with Zstandard, using a dictionary of
identifiers. It is reported if it still adds nearly one byte per character. The line after a secret also counts as a
sensitive context, so keys wrapped over multiple lines are detected in full.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide.llm.batches import (
    CHUNK_BYTES,
    iter_chunks,
    apply_text_udf,
    sanitize_text,
)

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "novel")
MASK = "[REDACTED]"

SECRETS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "value_start": pa.int64(),
        }
    )
)

# Maps each kind to its regex and the minimum length of the secret, which is captured by the ``value`` group.
_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(?P<value>AKIA[A-Z0-9]+)", 20),
    "hex": (r"(?P<value>[0-9a-f]{24,})", 24),
}

# Marks a sensitive context: a credential keyword, or the username that precedes a password in a URL.
_SENSITIVE_PATTERN = r"(?i:passw|passphrase|pwd|secret|token|key|credential|auth|bearer|signature|session|cookie)|://\w+:"

# Candidates are quoted assignment values, which may contain special characters, or runs of encoded-key characters.
_QUOTED_PATTERN = r"""[:=] {0,8}(?P<quote>["'])(?P<quoted>[!#-&(-~]{16,}+)(?P=quote)"""
_ENCODED_PATTERN = r"(?:[A-Za-z0-9+/_~-]|\.(?=[A-Za-z0-9])){16,}+=*"

# Separator between the lines of a wrapped key, including keys written as string literals in code.
_LINE_WRAP_PATTERN = r"""[ \t\r"'+\\]*+(?:\n[ \t"']*+|(?<=\\))"""

_IDENTIFIER_PART_PATTERN = r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])"
_LETTER_SAMPLE_SIZE = 2048

# Longer runs of letters may be secrets, and a frequently duplicated secret must not end up in the dictionary.
_PART_LENGTHS = range(4, 15)

# Common identifier parts, included regardless of the corpus.
_COMMON_PARTS = """
    access account address admin application authentication authorization backend bucket cache callback certificate
    change client cluster config configuration connection context controller create credentials current database
    default delete development directory encrypted encryption endpoint environment example expiration factory file
    generate handler header identifier identity index instance internal length local location login manager message
    middleware name number object options parameter password path placeholder private production profile project
    property provider public refresh region registry replace repository request resource response secret security
    server service session settings signature signing storage store string system timeout token update user
    validation value variable version your
""".split()


class Secret(NamedTuple):
    """A finding with zero-based, end-exclusive code point offsets. The secret value begins at ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int


@dataclass(frozen=True)
class NoveltyConfig:
    """Thresholds for detecting secrets that match no pattern. Distances are in characters.

    Equal-length strings on consecutive lines use a lower threshold, because the other lines of a wrapped key prime
    the compressor with its alphabet.
    """

    sensitive_reach: int = 48
    surroundings: int = 512
    min_bytes_per_character: float = 0.72
    min_bytes_when_wrapped: float = 0.6


def build_identifier_dictionary(docs: DataFrame, max_parts: int = 2_000) -> bytes:
    """Build a compression dictionary from common identifier parts plus the top ``max_parts`` by document frequency.

    Parts are counted in all documents that have a sensitive context, since candidates are only scored in those.
    """

    def count_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, 16 * CHUNK_BYTES):
            doc_freqs: Counter = Counter()
            for text in (
                chunk["text"]
                .filter(pc.match_substring_regex(chunk["text"], _SENSITIVE_PATTERN))
                .to_pylist()
            ):
                doc_freqs.update(
                    {
                        part
                        for part in re.findall(_IDENTIFIER_PART_PATTERN, text)
                        if len(part) in _PART_LENGTHS
                    }
                )
            yield pa.record_batch(
                [
                    pa.array(doc_freqs, pa.string()),
                    pa.array(doc_freqs.values(), pa.int64()),
                ],
                ["part", "uses"],
            )

    partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_parts, "part string, uses long"
    )
    total_counts = (
        partial_counts.groupBy("part")
        .agg(F.sum("uses").alias("uses"))
        .filter("uses > 1")
    )
    corpus_parts = [
        row.part for row in total_counts.orderBy(F.desc("uses"), "part").head(max_parts)
    ]
    common_parts = [f"{part}_{part.title()}{part.upper()}" for part in _COMMON_PARTS]
    # Zstandard encodes matches near the end of a dictionary most cheaply, so put the most frequent parts last.
    return "_".join([*reversed(corpus_parts), *common_parts]).encode()


def with_secrets(
    docs: DataFrame, dictionary: bytes, novelty: NoveltyConfig = NoveltyConfig()
) -> DataFrame:
    """Add a ``secrets`` array with every :class:`Secret` found, sorted by start and then in ``KINDS`` order.

    Each pattern yields its leftmost non-overlapping matches; matches of different kinds may overlap. A novel string
    is added unless a pattern already covers it. Results depend only on a row's full ``text``, and null or empty text
    has no secrets. Other columns pass through, nulls included; an existing ``secrets`` column is replaced.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        findings: list[list[Secret]] = [[] for _ in range(len(texts))]
        for row_idx, _, secrets in SecretScanner(dictionary, novelty).scan_all(texts):
            findings[row_idx] = secrets
        return pa.array(findings, SECRETS_TYPE)

    return docs.withColumn("secrets", apply_text_udf(scan_batch, SECRETS_TYPE))


def mask_secrets(
    docs: DataFrame, dictionary: bytes, novelty: NoveltyConfig = NoveltyConfig()
) -> DataFrame:
    """Replace every secret that :func:`with_secrets` finds in ``text`` with ``MASK``, keeping all rows.

    Overlapping secrets get a single mask. The name a secret is assigned to is preserved, and null texts stay null.
    """

    def mask_batch(texts: pa.Array) -> pa.Array:
        redacted: list[str | None] = [None] * len(texts)
        for row_idx, text, secrets in SecretScanner(dictionary, novelty).scan_all(
            texts
        ):
            redacted[row_idx] = _redact_secrets(text, secrets)
        return pa.array(redacted, pa.string())

    return docs.withColumn(
        "text", F.coalesce(apply_text_udf(mask_batch, pa.string()), "text")
    )


class SecretScanner:
    """Per-task scanner that combines the regex patterns with a dictionary-primed compressor."""

    def __init__(self, dictionary: bytes, novelty: NoveltyConfig = NoveltyConfig()):
        self._novelty = novelty
        # Identifier parts are short, and only the parser used at high compression levels exploits such short matches.
        params = zstandard.ZstdCompressionParameters.from_level(
            19, source_size=4096, dict_size=len(dictionary), write_content_size=False
        )
        zstd_dict = zstandard.ZstdCompressionDict(
            dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        zstd_dict.precompute_compress(compression_params=params)
        self._compressor = zstandard.ZstdCompressor(
            dict_data=zstd_dict, compression_params=params
        )
        # The reversed dictionary adds no matches but supplies typical letter frequencies, even for very short texts.
        self._usual_letters = dictionary[::-1][:_LETTER_SAMPLE_SIZE].lower()

    def scan_all(self, texts: pa.Array) -> Iterator[tuple[int, str, list[Secret]]]:
        """Yield (row index, text, secrets) for each text with secrets, prefiltering with a single combined regex."""
        prefilter = "|".join(
            [
                _SENSITIVE_PATTERN,
                *(
                    pattern.replace("?P<value>", "?:")
                    for pattern, _ in _PATTERNS.values()
                ),
            ]
        )
        for row_idx in np.flatnonzero(
            pc.match_substring_regex(texts, prefilter)
        ).tolist():
            text = texts[row_idx].as_py()
            if secrets := self.scan(text):
                yield row_idx, text, secrets

    def scan(self, text: str) -> list[Secret]:
        """Return the secrets found in a single text."""
        secrets = [
            Secret(kind, *match.span(), match.start("value"))
            for kind, (pattern, min_length) in _PATTERNS.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match["value"]) >= min_length
        ]
        novel_secrets = (
            Secret("novel", start, end, start)
            for start, end in self._novel_spans(text, secrets)
        )
        return sorted(
            [*secrets, *novel_secrets],
            key=lambda secret: (secret.start, KINDS.index(secret.kind)),
        )

    def marginal_bytes(self, text: str, start: int, end: int) -> int:
        """Return the bytes ``text[start:end]`` adds to its compressed context, ignoring copies of it in the context."""
        window_size = self._novelty.surroundings
        candidate = text[start:end]
        context = (
            text[end : end + window_size] + text[max(0, start - window_size) : start]
        )
        if candidate.isupper():
            candidate = candidate.lower()
            context = context.lower()
        baseline = self._usual_letters + context.replace(candidate, "").encode()
        return len(self._compressor.compress(baseline + candidate.encode())) - len(
            self._compressor.compress(baseline)
        )

    def _novel_spans(
        self, text: str, known_secrets: list[Secret]
    ) -> Iterator[tuple[int, int]]:
        covered = np.zeros(len(text), np.bool_)
        for secret in known_secrets:
            covered[secret.start : secret.end] = True
        sensitive_re = re.compile(_SENSITIVE_PATTERN, re.ASCII)
        line_wrap_re = re.compile(_LINE_WRAP_PATTERN)
        novelty = self._novelty
        spans, last_end = _candidates(text), -1
        equal_length_pairs = (
            (left, right)
            for left, right in pairwise(spans)
            if left[1] - left[0] == right[1] - right[0]
        )
        wrapped_spans = {
            span
            for left, right in equal_length_pairs
            if line_wrap_re.fullmatch(text, left[1], right[0])
            for span in (left, right)
        }
        for start, end in spans:
            context_start = max(0, start - novelty.sensitive_reach)
            continues_secret = last_end >= context_start and line_wrap_re.fullmatch(
                text, last_end, start
            )
            if not continues_secret and not sensitive_re.search(
                text, context_start, start
            ):
                continue
            if not covered[start:end].all():
                threshold = (
                    novelty.min_bytes_when_wrapped
                    if (start, end) in wrapped_spans
                    else novelty.min_bytes_per_character
                )
                if self.marginal_bytes(text, start, end) < threshold * (end - start):
                    continue
                yield start, end
            covered[start:end], last_end = True, end


def _candidates(text: str) -> list[tuple[int, int]]:
    """Return candidate secret spans, sorted by start and then longest first."""
    quoted = {
        match.span("quoted")
        for match in re.finditer(_QUOTED_PATTERN, text)
        if _has_mixed_char_classes(match["quoted"])
    }
    encoded = {match.span() for match in re.finditer(_ENCODED_PATTERN, text)}
    return sorted(quoted | encoded, key=lambda span: (span[0], -span[1]))


def _has_mixed_char_classes(value: str) -> bool:
    """Return whether ``value`` contains lowercase letters, uppercase letters and digits, as passwords typically do.

    Special characters compress poorly, so format strings and paths would otherwise be false positives.
    """
    return all(
        re.search(char_class, value) for char_class in ("[a-z]", "[A-Z]", "[0-9]")
    )


def _redact_secrets(text: str, secrets: list[Secret]) -> str:
    parts, cursor = [], 0
    for start, end in sorted((secret.value_start, secret.end) for secret in secrets):
        if start >= cursor:
            parts += [text[cursor:start], MASK]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
