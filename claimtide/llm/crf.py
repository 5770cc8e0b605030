"""Binary linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Sequences are concatenated and processed as a batch. Sequence ``i`` occupies ``offsets[i]:offsets[i + 1]``.
"""

from dataclasses import dataclass

import numpy as np

from claimtide.llm.optimize import minimize, sigmoid


@dataclass(frozen=True)
class ChainCrf:
    """CRF with emission score ``features @ weights + bias`` for label 1 and pair scores ``transitions[prev, curr]``."""

    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 at each position, given its whole sequence."""
        forward, backward, _ = _forward_backward(
            features @ self.weights + self.bias, self.transitions, offsets
        )
        return sigmoid(forward + backward)


def fit_crf(
    features: np.ndarray, labels: np.ndarray, offsets: np.ndarray, l2_penalty: float
) -> ChainCrf:
    """Fit a CRF by L2-regularized maximum likelihood. The penalty applies on the standardized feature scale."""
    mean = features.mean(axis=0)
    std = features.std(axis=0)
    std[std < 1e-6] = 1.0
    inputs = np.column_stack([(features - mean) / std, np.ones(len(features))])

    def compute_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = negative_log_likelihood(params, inputs, labels, offsets)
        return loss + l2_penalty / 2 * (params @ params), gradient + l2_penalty * params

    best_params = minimize(compute_loss, np.zeros(inputs.shape[1] + 4), tolerance=1e-5)
    weights = best_params[:-5] / std
    return ChainCrf(
        weights, best_params[-5] - mean @ weights, best_params[-4:].reshape(2, 2)
    )


def negative_log_likelihood(
    params: np.ndarray, inputs: np.ndarray, labels: np.ndarray, offsets: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the loss and its gradient. ``params`` holds the input weights followed by four transition scores."""
    emissions = inputs @ params[:-4]
    transitions = params[-4:].reshape(2, 2)
    forward, backward, log_partition = _forward_backward(
        emissions, transitions, offsets
    )
    pair_ends = np.delete(np.arange(len(labels)), offsets[:-1])

    prev_logit = forward[pair_ends - 1]
    curr_logit = (emissions + backward)[pair_ends]
    pairwise = (
        np.stack(
            [np.zeros(len(pair_ends)), curr_logit, prev_logit, prev_logit + curr_logit]
        )
        + params[-4:, None]
    )
    pairwise = np.exp(pairwise - pairwise.max(axis=0))
    expected_counts = (pairwise / pairwise.sum(axis=0)).sum(axis=1)
    observed_counts = np.bincount(
        2 * labels[pair_ends - 1] + labels[pair_ends], minlength=4
    )

    loss = log_partition - emissions @ labels - observed_counts @ params[-4:]
    return loss, np.concatenate(
        [
            (sigmoid(forward + backward) - labels) @ inputs,
            expected_counts - observed_counts,
        ]
    )


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the forward and backward messages as log-odds of label 1, and the log-partition summed over sequences."""
    (trans_00, trans_01), (trans_10, trans_11) = transitions
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths)
    first_pos = offsets[:-1][longest_first]
    last_pos = offsets[1:][longest_first] - 1
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(1, lengths.max(initial=1))
    )

    forward = emissions.astype(np.float64)
    backward = np.zeros(len(emissions))
    log_partition = 0.0
    for step, num_active in enumerate(active_counts, start=1):
        pos = first_pos[:num_active] + step
        log_norm = np.logaddexp(trans_00, forward[pos - 1] + trans_10)
        forward[pos] += np.logaddexp(trans_01, forward[pos - 1] + trans_11) - log_norm
        log_partition += log_norm.sum()

        pos = last_pos[:num_active] - step
        next_logit = emissions[pos + 1] + backward[pos + 1]
        backward[pos] = np.logaddexp(trans_10, next_logit + trans_11) - np.logaddexp(
            trans_00, next_logit + trans_01
        )
    return forward, backward, log_partition + np.logaddexp(0, forward[last_pos]).sum()
