"""Greedy longest-match parsing of texts into phrases, using a reference's suffix automaton (Blumer et al., 1985)."""

from dataclasses import dataclass

import numpy as np

# Byte used to pad a column after the end of its text. It never occurs within a text.
PADDING = 0

# Symbol 0 is reserved for padding, and symbol 1 for any byte that isn't in the reference text.
_FIRST_SYMBOL = 2


def build_suffix_automaton(text: bytes) -> np.ndarray:
    """Build the suffix automaton of ``text`` as (state, byte, next state) transitions. The initial state is 0."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, lengths, last = [-1], [0], 0
    for byte in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        next_state = transitions[state][byte]
        if lengths[next_state] == lengths[state] + 1:
            suffix_links[last] = next_state
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[next_state]))
        suffix_links.append(suffix_links[next_state])
        lengths.append(lengths[state] + 1)
        suffix_links[next_state] = suffix_links[last] = clone
        while state >= 0 and transitions[state][byte] == next_state:
            transitions[state][byte] = clone
            state = suffix_links[state]
    rows = [
        (state, byte, target)
        for state, edges in enumerate(transitions)
        for byte, target in edges.items()
    ]
    return np.array(rows, np.int32).reshape(-1, 3)


@dataclass(frozen=True)
class PhraseCounter:
    """A flat transition table in which a failed match starts the next phrase, so each byte takes a single lookup.

    Each state is encoded as its row offset. The first rows represent the start of a new phrase, one per symbol.
    """

    symbols: np.ndarray
    table: np.ndarray
    width: int

    @classmethod
    def of(cls, transitions: np.ndarray) -> "PhraseCounter":
        """Build a counter from the transitions returned by :func:`build_suffix_automaton`."""
        states, byte_values, targets = transitions.T
        alphabet = np.flatnonzero(np.bincount(byte_values))
        width = _FIRST_SYMBOL + len(alphabet)
        symbols = np.ones(256, np.uint8)
        symbols[PADDING], symbols[alphabet] = 0, np.arange(_FIRST_SYMBOL, width)

        restart_states = np.arange(width, dtype=np.int32) * width
        restart_states[0] = width * width
        table = np.tile(restart_states, (width + targets.max(initial=0) + 1, 1))
        table[width + states, symbols[byte_values]] = (width + targets) * width
        table[_FIRST_SYMBOL:width] = table[table[width, _FIRST_SYMBOL:] // width]
        table[width] = restart_states
        return cls(symbols, table.ravel(), width)

    def count(self, byte_matrix: np.ndarray) -> np.ndarray:
        """Count the greedy longest-match phrases in each column of bytes. An unknown byte counts as one phrase."""
        initial_state = self.width * self.width
        states = np.full(byte_matrix.shape[1], initial_state, np.int32)
        phrase_counts = np.zeros(byte_matrix.shape[1], np.int32)
        symbols = np.frombuffer(
            byte_matrix.tobytes().translate(self.symbols.tobytes()), np.uint8
        ).reshape(byte_matrix.shape)
        for symbol_row in symbols:
            states = self.table.take(states + symbol_row)
            phrase_counts += states < initial_state
        return phrase_counts
