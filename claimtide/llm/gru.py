"""NumPy implementation of a GRU (Cho et al., 2014) with a class-factored softmax (Mikolov et al., 2011).

A token's probability is P(class | hidden state) * P(token | class, hidden state).
Text is batched into parallel streams (lanes) and processed in windows, with the hidden state carried between windows.
The batch dimension is the last array axis, where NumPy's loops are fastest.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from claimtide.llm.arrays import find_run_offsets, offsets_to_segment_ids, sum_segments

_FLOAT_DTYPE = np.float32
_SCORING_WINDOW = 32
_MIN_LANE_LENGTH = 256
_SCORING_LANES = 512


class Weights(NamedTuple):
    """Views into a flat parameter vector. Gate order is update, reset, candidate. Any bias is the last column."""

    embeddings: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    to_class: np.ndarray
    to_symbol: np.ndarray


class _ForwardCache(NamedTuple):
    """Forward-pass activations cached for the backward pass."""

    embedded: np.ndarray
    carried: np.ndarray
    earlier: np.ndarray
    recurrent: np.ndarray
    gates: np.ndarray
    states: np.ndarray


@dataclass(frozen=True)
class Network:
    """GRU architecture. Class ``c`` contains the tokens ``class_bounds[c]:class_bounds[c + 1]``."""

    hidden: int
    class_bounds: np.ndarray

    @property
    def start(self) -> int:
        """The beginning-of-sequence (BOS) token, which also resets the hidden state."""
        return int(self.class_bounds[-1])

    def inputs(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Shift the tokens right by one and start each text with the BOS token. Texts must be non-empty."""
        inputs = np.roll(tokens, 1)
        inputs[offsets[:-1]] = self.start
        return inputs

    def initial(self, unigram_probs: np.ndarray, seed: int) -> np.ndarray:
        """Initialize parameters so that the network predicts ``unigram_probs`` regardless of context."""
        params = np.zeros(sum(map(math.prod, self._shapes())), _FLOAT_DTYPE)
        weights = self._views(params)
        rng = np.random.default_rng(seed)
        weights.embeddings[:] = rng.normal(0, 0.3, weights.embeddings.shape)
        for matrix in (weights.from_input[:, :-1], weights.from_state):
            matrix[:] = rng.normal(0, self.hidden**-0.5, matrix.shape)
        class_probs = sum_segments(unigram_probs, self.class_bounds)
        weights.to_class[:, -1] = np.log(class_probs)
        weights.to_symbol[:, -1] = np.log(
            unigram_probs / class_probs[offsets_to_segment_ids(self.class_bounds)]
        )
        return params

    def log_probabilities(
        self, params: np.ndarray, tokens: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log-probability of each text. A text is never split across lanes."""
        weights = self._views(params)
        inputs = self.inputs(tokens, offsets)
        lane_length = max(_MIN_LANE_LENGTH, len(tokens) // _SCORING_LANES)
        lane_offsets = offsets[find_run_offsets(offsets[:-1] // lane_length)]
        longest_first = np.argsort(-np.diff(lane_offsets))
        starts = lane_offsets[:-1][longest_first]
        lengths = np.diff(lane_offsets)[longest_first]

        log_probs = np.zeros(len(tokens), params.dtype)
        state = np.zeros((self.hidden, len(starts)), params.dtype)
        for window_start in range(0, lengths.max(initial=0), _SCORING_WINDOW):
            num_active = np.count_nonzero(lengths > window_start)
            steps = window_start + np.arange(_SCORING_WINDOW)[:, None]
            is_valid = steps < lengths[:num_active]
            positions = np.where(is_valid, starts[:num_active] + steps, 0)
            states = self._forward(
                weights, inputs[positions], state[:, :num_active]
            ).states
            state = states[-1]
            log_probs[positions[is_valid]] = self._predict(
                weights, states, tokens[positions]
            )[0][is_valid.ravel()]
        return sum_segments(log_probs, offsets)

    def gradient(
        self,
        params: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean-loss gradient and final hidden state for one (steps, batch) window starting from ``state``.

        Backpropagation is truncated at the window start. Targets equal to ``start`` are padding and add no loss.
        """
        gradient = np.zeros_like(params)
        weights = self._views(params)
        grads = self._views(gradient)
        cache = self._forward(weights, inputs, state)
        _, d_states = self._predict(weights, cache.states, targets, grads)
        self._backward(weights, grads, cache, inputs, d_states)
        return (
            gradient / max(1, np.count_nonzero(targets != self.start)),
            cache.states[-1],
        )

    def _shapes(self) -> list[tuple[int, int]]:
        dim = self.hidden
        n_classes = len(self.class_bounds) - 1
        n_vocab = self.start
        return [
            (n_vocab + 1, dim),
            (3 * dim, dim + 1),
            (3 * dim, dim),
            (n_classes, dim + 1),
            (n_vocab, dim + 1),
        ]

    def _views(self, params: np.ndarray) -> Weights:
        shapes = self._shapes()
        parts = np.split(params, np.cumsum([math.prod(shape) for shape in shapes])[:-1])
        return Weights(*(part.reshape(shape) for part, shape in zip(parts, shapes)))

    def _forward(
        self, weights: Weights, inputs: np.ndarray, state: np.ndarray
    ) -> _ForwardCache:
        dim, (num_steps, batch_size) = self.hidden, inputs.shape
        embedded = np.ones((num_steps, dim + 1, batch_size), state.dtype)
        embedded[:, :dim] = weights.embeddings.take(inputs, axis=0).transpose(0, 2, 1)
        carry_mask = (inputs != self.start).astype(state.dtype)
        gates = weights.from_input @ embedded
        recurrent = np.empty_like(gates)
        prev_states, states = np.empty((2, num_steps, dim, batch_size), state.dtype)
        for step in range(num_steps):
            prev_state = np.multiply(state, carry_mask[step], out=prev_states[step])
            state_proj = np.matmul(weights.from_state, prev_state, out=recurrent[step])
            update_reset = gates[step, : 2 * dim]
            candidate = gates[step, 2 * dim :]
            update_reset += state_proj[: 2 * dim]
            _softsign_inplace(update_reset)
            update_reset *= 0.5
            update_reset += 0.5
            candidate += update_reset[dim:] * state_proj[2 * dim :]
            _softsign_inplace(candidate)
            state = np.subtract(prev_state, candidate, out=states[step])
            state *= update_reset[:dim]
            state += candidate
        return _ForwardCache(
            embedded, carry_mask, prev_states, recurrent, gates, states
        )

    def _predict(
        self,
        weights: Weights,
        states: np.ndarray,
        targets: np.ndarray,
        grads: Weights | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return flat target log-probabilities. Given ``grads``, accumulate into it and also return state gradients."""
        num_steps, dim, batch_size = states.shape
        num_classes = len(self.class_bounds) - 1
        class_ids = np.append(
            offsets_to_segment_ids(self.class_bounds), num_classes
        ).astype(np.int16)[targets.ravel()]
        ends = np.cumsum(np.bincount(class_ids, minlength=num_classes))[
            :num_classes
        ].tolist()
        order = np.argsort(class_ids, kind="stable")[: ends[-1]]
        class_ids = class_ids[order]
        idx_in_class = targets.ravel()[order] - self.class_bounds[class_ids]
        features = np.ones((num_steps, batch_size, dim + 1), states.dtype)
        features[:, :, :dim] = states.transpose(0, 2, 1)
        features = features.reshape(-1, dim + 1).take(order, axis=0)

        def iter_output_layers() -> Iterator[tuple[str, slice, slice, np.ndarray]]:
            yield "to_class", slice(None), slice(None), class_ids
            for start, end, low, high in zip(
                [0, *ends], ends, self.class_bounds, self.class_bounds[1:]
            ):
                if end > start and high - low > 1:
                    yield "to_symbol", slice(low, high), slice(
                        start, end
                    ), idx_in_class[start:end]

        sorted_log_probs = np.zeros(len(order), states.dtype)
        d_features = np.zeros_like(features) if grads else None
        for name, units, rows, labels in iter_output_layers():
            matrix = getattr(weights, name)[units]
            target_idx = (labels, np.arange(len(labels)))
            scores = matrix @ features[rows].T
            scores -= scores.max(axis=0)
            target_logits = scores[target_idx]
            sum_exp = np.exp(scores, out=scores).sum(axis=0)
            sorted_log_probs[rows] += target_logits - np.log(sum_exp)
            if grads:
                scores *= 1 / sum_exp
                scores[target_idx] -= 1
                getattr(grads, name)[units] += scores @ features[rows]
                d_features[rows] += scores.T @ matrix

        log_probs = np.zeros(num_steps * batch_size, states.dtype)
        log_probs[order] = sorted_log_probs
        if not grads:
            return log_probs, None
        d_states = np.zeros((num_steps * batch_size, dim + 1), states.dtype)
        d_states[order] = d_features
        return log_probs, np.ascontiguousarray(
            d_states.reshape(num_steps, batch_size, -1).transpose(0, 2, 1)[:, :dim]
        )

    def _backward(
        self,
        weights: Weights,
        grads: Weights,
        cache: _ForwardCache,
        inputs: np.ndarray,
        d_states: np.ndarray,
    ) -> None:
        dim = self.hidden
        d_embedded = np.empty((dim, *inputs.shape), d_states.dtype)
        d_gates, d_next = np.empty_like(cache.gates[0]), 0
        for step in reversed(range(len(inputs))):
            update, reset, candidate = (
                cache.gates[step, gate * dim : (gate + 1) * dim] for gate in range(3)
            )
            d_hidden = d_states[step] + d_next
            d_carry = d_hidden * update
            np.multiply(
                d_hidden - d_carry,
                _softsign_derivative(candidate),
                out=d_gates[2 * dim :],
            )
            np.multiply(d_hidden, cache.earlier[step] - candidate, out=d_gates[:dim])
            np.multiply(
                d_gates[2 * dim :],
                cache.recurrent[step, 2 * dim :],
                out=d_gates[dim : 2 * dim],
            )
            d_gates[: 2 * dim] *= 0.5 * _softsign_derivative(
                2 * cache.gates[step, : 2 * dim] - 1
            )
            grads.from_input[:] += d_gates @ cache.embedded[step].T
            d_embedded[:, step] = weights.from_input[:, :dim].T @ d_gates

            d_gates[2 * dim :] *= reset
            grads.from_state[:] += d_gates @ cache.earlier[step].T
            d_next = (d_carry + weights.from_state.T @ d_gates) * cache.carried[step]
        input_ids = inputs.ravel().astype(np.intp)
        for unit, d_unit in enumerate(d_embedded):
            grads.embeddings[:, unit] = np.bincount(
                input_ids, d_unit.ravel(), self.start + 1
            )


class Trainer:
    """Trains a network with truncated backpropagation through time and the Adam optimizer (Kingma and Ba, 2015)."""

    def __init__(
        self,
        network: Network,
        params: np.ndarray,
        learning_rate: float,
        bptt_len: int,
        max_batch_size: int,
    ):
        self.parameters = params.copy()
        self._network = network
        self._rate = learning_rate
        self._window = bptt_len
        self._lanes = max_batch_size
        self._mean, self._square = np.zeros((2, len(params)), params.dtype)
        self._updates = 0

    def learn(self, tokens: np.ndarray, offsets: np.ndarray) -> None:
        """Train for one pass over the texts. Small inputs use fewer lanes so that they still produce many updates."""
        network = self._network
        lanes = int(np.clip(math.isqrt(len(tokens) // self._window), 1, self._lanes))

        def batchify(values: np.ndarray) -> np.ndarray:
            return (
                np.pad(values, (0, -len(values) % lanes), constant_values=network.start)
                .reshape(lanes, -1)
                .T.copy()
            )

        inputs = batchify(network.inputs(tokens, offsets))
        targets = batchify(tokens)
        state = np.zeros((network.hidden, lanes), self.parameters.dtype)
        for window_start in range(0, len(inputs), self._window):
            steps = slice(window_start, window_start + self._window)
            gradient, state = network.gradient(
                self.parameters, inputs[steps], targets[steps], state
            )
            self._update(gradient / max(1.0, float(np.linalg.norm(gradient))))

    def _update(self, gradient: np.ndarray) -> None:
        self._updates += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        step_size = (
            self._rate * math.sqrt(1 - 0.99**self._updates) / (1 - 0.9**self._updates)
        )
        self.parameters -= step_size * self._mean / (np.sqrt(self._square) + 1e-6)


def _softsign_inplace(values: np.ndarray) -> None:
    """Apply softsign in place. It has a similar shape to tanh but is much cheaper to compute."""
    scale = np.abs(values)
    scale += 1
    values /= scale


def _softsign_derivative(activations: np.ndarray) -> np.ndarray:
    return np.square(1 - np.abs(activations))
