"""64-bit SimHash fingerprints (Charikar, 2002): each bit is the majority vote of the feature hashes."""

import numpy as np

from claimtide.llm.arrays import offsets_to_segment_ids

_BYTE_TO_VOTES = (
    2.0
    * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
    - 1
)


def bit_votes(hashes: np.ndarray) -> np.ndarray:
    """Return 64 votes per hash, least significant bit first: 1 if the bit is set, otherwise -1."""
    bits = np.unpackbits(
        hashes.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, 64)
    return 2 * bits.view(np.int8) - 1


def votes_to_fingerprints(votes: np.ndarray) -> np.ndarray:
    """Convert each row of 64 summed votes to a fingerprint. Ties produce a 0 bit."""
    return np.packbits(votes > 0, axis=1, bitorder="little").view("<u8").ravel()


def fingerprint_segments(
    hashes: np.ndarray, offsets: np.ndarray, weights: np.ndarray | None = None
) -> np.ndarray:
    """Compute the fingerprint of each segment of hashes, using byte histograms to take 8 passes instead of 64."""
    num_segments = len(offsets) - 1
    bin_offsets = 256 * offsets_to_segment_ids(offsets)
    byte_columns = hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    histograms = (
        np.bincount(bin_offsets + values, weights, 256 * num_segments).reshape(
            num_segments, 256
        )
        for values in byte_columns
    )
    return votes_to_fingerprints(
        np.hstack([histogram @ _BYTE_TO_VOTES for histogram in histograms])
    )
