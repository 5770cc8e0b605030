"""Interpolated Kneser-Ney smoothing (Chen and Goodman, 1999) over integer token IDs.

Each n-gram is encoded as one integer whose base-``vocab_size`` digits are its tokens, earliest token most significant.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd

DISCOUNT = 0.75


class _NgramTable(NamedTuple):
    """Discounted probabilities and backoff weights for one n-gram order. The last entry of each is for unseen keys."""

    modulus: int
    grams: pd.Index
    kept: np.ndarray
    contexts: pd.Index
    passed: np.ndarray


class KneserNey:
    """Language model built from the ``counts`` of distinct ``ngrams``. Unigrams back off to ``backoff_probs``."""

    def __init__(
        self,
        ngrams: np.ndarray,
        counts: np.ndarray,
        order: int,
        backoff_probs: np.ndarray,
    ):
        self._backoff = backoff_probs
        self._orders: list[_NgramTable] = []
        vocab_size = len(backoff_probs)
        for n in range(order, 0, -1):
            contexts, context_idx = np.unique(ngrams // vocab_size, return_inverse=True)
            context_totals = np.bincount(context_idx, counts)
            probs = np.append((counts - DISCOUNT) / context_totals[context_idx], 0.0)
            backoffs = np.append(
                DISCOUNT * np.bincount(context_idx) / context_totals, 1.0
            )
            self._orders.insert(
                0,
                _NgramTable(
                    vocab_size**n, pd.Index(ngrams), probs, pd.Index(contexts), backoffs
                ),
            )
            # Lower orders use continuation counts: the number of distinct tokens that precede each n-gram.
            ngrams, counts = np.unique(
                ngrams % vocab_size ** (n - 1), return_counts=True
            )

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the conditional probability of each n-gram's last token given its context."""
        vocab_size = len(self._backoff)
        probs = self._backoff[ngrams % vocab_size]
        for table in self._orders:
            suffixes = ngrams % table.modulus
            backoff_weights = table.passed[
                table.contexts.get_indexer(suffixes // vocab_size)
            ]
            probs = (
                table.kept[table.grams.get_indexer(suffixes)] + backoff_weights * probs
            )
        return probs


def continuation_probabilities(ngrams: np.ndarray, vocab_size: int) -> np.ndarray:
    """Return a smoothed distribution over the vocabulary from each token's distinct predecessor count in ``ngrams``."""
    continuation_counts = (
        np.bincount(
            np.unique(ngrams % vocab_size**2) % vocab_size, minlength=vocab_size
        )
        + DISCOUNT
    )
    return continuation_counts / continuation_counts.sum()
