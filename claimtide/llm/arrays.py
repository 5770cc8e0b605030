"""Helpers for ragged arrays: variable-length segments stored contiguously, such as the words of a batch of texts.

Segment ``i`` occupies ``offsets[i]:offsets[i + 1]``.
"""

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_segments(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment ID and position within its segment, given the segment lengths."""
    offsets = lengths_to_offsets(lengths)
    segment_ids = offsets_to_segment_ids(offsets)
    return segment_ids, np.arange(offsets[-1]) - offsets[segment_ids]


def sum_segments(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to zero."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty_ids = np.flatnonzero(np.diff(offsets))
    sums[non_empty_ids] = np.add.reduceat(
        values[: offsets[-1]], offsets[non_empty_ids], dtype=dtype
    )
    return sums


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every input bit affects every output bit."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values
