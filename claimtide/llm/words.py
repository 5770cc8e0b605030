"""Vectorized tokenization and word hashing, operating directly on Arrow buffers.

No Python object is allocated per word. Words and shingles are identified by 64-bit hashes, so a few collisions are
expected among ten billion distinct values.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimtide.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    sum_segments,
    mix64,
    expand_segments,
)

SPACE = 0x20

_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Tokenized texts. Word ``w`` is ``data[starts[w]:ends[w]]``; text ``t`` has words ``bounds[t]:bounds[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def marked(
        cls, data: np.ndarray, text_offsets: np.ndarray, word_mask: np.ndarray
    ) -> "Words":
        """Build words from the contiguous runs of bytes where ``word_mask`` is true."""
        edges = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts = edges[::2].copy()
        return cls(data, starts, edges[1::2], np.searchsorted(starts, text_offsets))

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return offsets_to_segment_ids(self.bounds)

    def words_left(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.starts)
        )

    def hashes(self, first_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or only its prefix of up to ``first_bytes`` bytes."""
        lengths = self.ends - self.starts
        if first_bytes:
            lengths = np.minimum(lengths, first_bytes)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = mix64(
            uint64_view[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        )

        long_words = np.flatnonzero(lengths > 8)
        num_extra_blocks = (lengths[long_words] - 1) // 8
        segment_ids, block_indices = expand_segments(num_extra_blocks)
        word_ids = long_words[segment_ids]
        offsets = 8 * (block_indices + 1)
        blocks = (
            uint64_view[self.starts[word_ids] + offsets]
            & _PREFIX_BYTE_MASKS[np.minimum(lengths[word_ids] - offsets, 8)]
        )
        hashes[long_words] += sum_segments(
            mix64(mix64(blocks) + offsets.view(np.uint64)),
            lengths_to_offsets(num_extra_blocks),
            np.uint64,
        )
        return hashes + lengths.view(np.uint64) * _GOLDEN_RATIO


def encode_texts(texts: pa.Array, ending: str = " ") -> tuple[np.ndarray, np.ndarray]:
    """Append ``ending`` to each text and return the UTF-8 buffer, right-padded with eight spaces, and text offsets."""
    string_type = pa.large_string()
    terminated = pc.binary_join_element_wise(
        texts.cast(string_type),
        pa.scalar("", string_type),
        pa.scalar(ending, string_type),
    )
    offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
    data = np.full(offsets[-1] + 8, SPACE, np.uint8)
    data[: offsets[-1]] = np.frombuffer(
        terminated.buffers()[2] or b"", np.uint8, offsets[-1]
    )
    return data, offsets


def is_between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in the inclusive ASCII range ``first`` to ``last``."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == SPACE) | is_between(data, "\t", "\r")


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Lowercase A-Z and split on ASCII whitespace, preserving byte offsets."""
    data, offsets = encode_texts(pc.ascii_lower(texts))
    return Words.marked(data, offsets, ~is_whitespace(data))


def tokenize_alphanumeric(texts: pa.Array, digits: bool = True) -> Words:
    """Split into lowercase runs of letters and optionally ``digits``, so matching ignores case and punctuation.

    All non-ASCII characters count as letters, except the symbols in U+0080-U+00BF and U+2000-U+203F.
    """
    data, offsets = encode_texts(pc.utf8_lower(texts))
    word_mask = is_between(data, "a", "z") | (data >= 0x80)
    if digits:
        word_mask |= is_between(data, "0", "9")
    latin1_symbols = np.flatnonzero(data == 0xC2)
    general_punctuation = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
    word_mask[latin1_symbols[:, None] + np.arange(2)] = False
    word_mask[general_punctuation[:, None] + np.arange(3)] = False
    return Words.marked(data, offsets, word_mask)


def normalize_whitespace(words: Words) -> Words:
    """Return the same words with exactly one space after each."""
    lengths = words.ends - words.starts
    edges = np.zeros(len(words.data), np.bool_)
    edges[words.starts] = edges[words.ends] = True
    keep_mask = np.logical_xor.accumulate(edges) | edges
    data = words.data[keep_mask]
    offsets = lengths_to_offsets(lengths + 1)
    data[offsets[1:] - 1] = SPACE
    return Words(
        np.append(data, np.full(8, SPACE, np.uint8)),
        offsets[:-1],
        offsets[1:] - 1,
        words.bounds,
    )


def shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width``-word shingle starting at each word. Shingles that run past the end of a text are invalid."""
    shingles = hashes.copy()
    for offset in range(1, width):
        shingles *= _GOLDEN_RATIO
        shingles[:-offset] += hashes[offset:]
    return mix64(shingles)
