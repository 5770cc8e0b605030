"""Align passages of a text with a source from shared seeds: collinear chaining, then word-level alignment."""

import math
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Chain score penalty per word skipped in either text. Each covered word scores 1.
GAP_COST = 0.1

# X-drop threshold: stop extending once the score falls this many edits below the best score.
_MAX_STALLED_WAVES = 4

# Gaps longer than this many words are never bridged, however well the surrounding text matches.
_MAX_BRIDGE_WORDS = 32

# Prevents floating-point error from rejecting matches exactly at the similarity threshold.
TOLERANCE = 1e-6


class Anchor(NamedTuple):
    """Merged seeds on one diagonal, covering ``length`` words from ``start`` (text) and ``source_start`` (source)."""

    start: int
    source_start: int
    length: int


class Alignment(NamedTuple):
    """Aligned word ranges in the text and the source (end exclusive), with the number of edits between them."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def similarity(self) -> float:
        """Normalized edit similarity: 1 - edits / length of the longer range."""
        return 1 - self.edits / max(
            self.end - self.start, self.source_end - self.source_start
        )


class _MaxFenwickTree:
    """Fenwick tree for exclusive prefix-maximum queries over (value, item) entries."""

    def __init__(self, size: int):
        self._tree = [(-math.inf, -1)] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        index += 1
        while index < len(self._tree):
            self._tree[index] = max(self._tree[index], entry)
            index += index & -index

    def below(self, index: int) -> tuple[float, int]:
        best = self._tree[0]
        while index:
            best = max(best, self._tree[index])
            index -= index & -index
        return best


def build_anchors(
    seeds: Iterable[tuple[int, int]], seed_words: int, spacing: int
) -> list[Anchor]:
    """Merge (start, source start) seeds within ``spacing`` on the same diagonal into anchors, in text order."""
    anchors: list[Anchor] = []
    for diagonal, start in sorted(
        (source_start - start, start) for start, source_start in seeds
    ):
        prev = anchors[-1] if anchors else None
        length = (
            start + seed_words - prev.start
            if prev and prev.source_start - prev.start == diagonal
            else math.inf
        )
        if prev and length <= prev.length + spacing:
            anchors[-1] = Anchor(prev.start, prev.source_start, length)
        else:
            anchors.append(Anchor(start, start + diagonal, seed_words))
    return sorted(anchors)


def score_chains(anchors: Sequence[Anchor]) -> tuple[list[float], list[int]]:
    """Return the score of the best chain ending at each anchor, and each anchor's predecessor index (or -1).

    Anchors must be in text order. A predecessor must end before the anchor starts in both texts. The gap cost separates
    into one term per anchor, so a sweep over the text with a prefix maximum over the source takes O(n log n).
    """
    source_ends = sorted({anchor.source_start + anchor.length for anchor in anchors})
    pending = sorted(
        ((anchor.start + anchor.length, idx) for idx, anchor in enumerate(anchors)),
        reverse=True,
    )
    tree = _MaxFenwickTree(len(source_ends))
    scores = []
    predecessors = []
    for anchor in anchors:
        while pending[-1][0] <= anchor.start:
            end, idx = pending.pop()
            source_end = anchors[idx].source_start + anchors[idx].length
            value = scores[idx] + GAP_COST * (end + source_end)
            tree.offer(bisect_left(source_ends, source_end), (value, idx))
        value, idx = tree.below(bisect_left(source_ends, anchor.source_start + 1))
        gain = value - GAP_COST * (anchor.start + anchor.source_start)
        scores.append(anchor.length + max(gain, 0))
        predecessors.append(idx if gain > 0 else -1)
    return scores, predecessors


def build_chains(anchors: Sequence[Anchor]) -> list[list[Anchor]]:
    """Greedily split anchors, given in text order, into disjoint collinear chains, highest score first."""
    scores, predecessors = score_chains(anchors)
    unassigned, chains = set(range(len(anchors))), []
    for idx in sorted(unassigned, key=scores.__getitem__, reverse=True):
        chain = []
        while idx in unassigned:
            unassigned.remove(idx)
            chain.append(anchors[idx])
            idx = predecessors[idx]
        if chain:
            chains.append(chain[::-1])
    return chains


def align(
    text: list[int],
    source: list[int],
    chain: Iterable[tuple[int, int]],
    min_similarity: float,
) -> list[Alignment]:
    """Return the alignments that meet ``min_similarity`` along a chain of (start, source start) anchors.

    Each anchor is extended in both directions, allowing sparse edits. A short gap between two extensions is aligned
    globally, and the extensions are merged if the result still meets the threshold.
    """
    edit_cost = 1 / (1 - min_similarity) if min_similarity < 1 else math.inf
    alignments: list[Alignment] = []
    for start, source_start in chain:
        prev = alignments[-1] if alignments else Alignment(0, 0, 0, 0, 0)
        left_limits = start - prev.end, source_start - prev.source_end
        right_limits = len(text) - start, len(source) - source_start
        if (
            min(left_limits) < 0
            or min(right_limits) <= 0
            or text[start] != source[source_start]
        ):
            continue
        left = _extend_alignment(
            text, source, start - 1, source_start - 1, -1, left_limits, edit_cost
        )
        right = _extend_alignment(
            text, source, start, source_start, 1, right_limits, edit_cost
        )
        curr = Alignment(
            start - left[0],
            start + right[0],
            source_start - left[1],
            source_start + right[1],
            left[2] + right[2],
        )
        if (
            alignments
            and max(curr.start - prev.end, curr.source_start - prev.source_end)
            <= _MAX_BRIDGE_WORDS
        ):
            gap_edits = edit_distance(
                text[prev.end : curr.start], source[prev.source_end : curr.source_start]
            )
            merged = prev._replace(
                end=curr.end,
                source_end=curr.source_end,
                edits=prev.edits + gap_edits + curr.edits,
            )
            # Cap the gap's edits at the shorter side's length so a long match can't absorb unrelated adjacent text.
            if merged.similarity >= min_similarity and gap_edits <= min(
                prev.end - prev.start, curr.end - curr.start
            ):
                alignments[-1] = merged
                continue
        alignments.append(curr)
    return alignments


def could_align(shared_mask: np.ndarray, min_words: int, min_similarity: float) -> bool:
    """Check whether any span of at least ``min_words`` would meet ``min_similarity`` if every shared word matched."""
    prefix_sums = np.zeros(len(shared_mask) + 1)
    np.add.accumulate(shared_mask - min_similarity, out=prefix_sums[1:])
    return bool(
        (
            prefix_sums[min_words:] + TOLERANCE
            >= np.minimum.accumulate(prefix_sums[:-min_words])
        ).any()
    )


def find_longest_alignment(
    text: list[int],
    source: list[int],
    start: int,
    source_start: int,
    min_words: int,
    min_similarity: float,
) -> Alignment | None:
    """Return the longest alignment around an anchor that meets ``min_words`` and ``min_similarity``, or None.

    Unlike in :func:`align`, high-similarity regions can offset low-similarity ones. The search radius starts at twice
    ``min_words`` and doubles each time the alignment grows.
    """
    best, radius = None, 2 * min_words
    while True:
        left_ends = _find_alignment_ends(
            _reversed_words_before(text, start, radius),
            _reversed_words_before(source, source_start, 2 * radius),
            start,
        )
        right_context = (
            text[start : start + radius],
            source[source_start : source_start + 2 * radius],
        )
        right_ends = np.array(_find_alignment_ends(*right_context, len(text) - start))
        candidates = []
        for left in left_ends:
            lengths, source_lengths, edits, is_relaxed = (right_ends + left).T
            valid = np.flatnonzero(lengths >= min_words)
            valid = valid[
                1 - edits[valid] / np.maximum(lengths, source_lengths)[valid]
                >= min_similarity
            ]
            for idx in valid[
                np.lexsort((edits[valid], -lengths[valid], is_relaxed[valid]))[:1]
            ]:
                candidates.append(
                    (
                        is_relaxed[idx],
                        -lengths[idx],
                        edits[idx],
                        left,
                        right_ends[idx].tolist(),
                    )
                )
        if not candidates:
            return best
        *_, left, right = min(candidates)
        if best and left[0] + right[0] <= best.end - best.start:
            return best
        best = Alignment(
            start - left[0],
            start + right[0],
            source_start - left[1],
            source_start + right[1],
            left[2] + right[2],
        )
        radius *= 2


def edit_distance(left: Sequence[int], right: Sequence[int]) -> int:
    """Compute the Levenshtein distance between two sequences, one row of the DP table at a time."""
    right_words = np.array(right, np.int64)
    columns = np.arange(len(right) + 1)
    row = columns
    for row_idx, word in enumerate(left, start=1):
        row = np.append(
            row_idx, np.minimum(row[1:] + 1, row[:-1] + (right_words != word))
        )
        row = np.minimum.accumulate(row - columns) + columns
    return int(row[-1])


def _reversed_words_before(words: list[int], end: int, count: int) -> list[int]:
    return words[max(0, end - count) : end][::-1]


def _find_alignment_ends(
    text: list[int], source: list[int], text_end: int
) -> list[tuple[int, int, int, bool]]:
    """Return candidate endpoints of a prefix alignment as (text length, source length, edits, is_relaxed).

    An endpoint is a matching word with no more edits than matches since any earlier endpoint, so a short match isn't
    padded with unrelated words. A relaxed endpoint allows a few more edits, but needs two matches or ``text_end``.
    """
    # Upper bound on the score gain from each position onward. Only words present in the source can add to the score.
    max_gains = [0] * len(text) + [_MAX_STALLED_WAVES]
    vocab = set(source)
    bigrams = set(pairwise(source))
    for i in reversed(range(len(text))):
        if text[i] not in vocab:
            max_gains[i] = max_gains[i + 1] and max_gains[i + 1] - 1
        else:
            max_gains[i] = (
                max(
                    max_gains[i + 1],
                    _MAX_STALLED_WAVES * ((text[i - 1], text[i]) in bigrams),
                )
                + 1
            )

    wavefront = {0: 0}
    edits = 0
    ends = []
    best_score = 0.0
    while wavefront:
        next_wavefront: dict[int, int] = {}
        prev_best_score = best_score
        for diag, offset in wavefront.items():
            limit = min(len(text), len(source) - diag)
            match_start = offset
            if offset > limit:
                continue
            while offset < limit and text[offset] == source[offset + diag]:
                offset += 1
            score = offset + diag / 2 - 2 * edits
            if score >= prev_best_score and (offset > match_start or not edits):
                ends.append((offset, offset + diag, edits, False))
                best_score = max(best_score, score)
            elif (
                offset == text_end or offset > match_start + 1
            ) and score >= prev_best_score - _MAX_STALLED_WAVES:
                ends.append((offset, offset + diag, edits, True))
            if score >= best_score - min(max_gains[offset], _MAX_BRIDGE_WORDS):
                for next_diag, next_offset in (
                    (diag, offset + 1),
                    (diag - 1, offset + 1),
                    (diag + 1, offset),
                ):
                    if next_offset > next_wavefront.get(next_diag, -1):
                        next_wavefront[next_diag] = next_offset
        wavefront, edits = next_wavefront, edits + 1
    return ends


def _extend_alignment(
    text: list[int],
    source: list[int],
    pos: int,
    source_pos: int,
    step: int,
    limits: tuple[int, int],
    edit_cost: float,
) -> tuple[int, int, int]:
    """Return (text length, source length, edits) of the best extension in direction ``step``, up to ``limits`` words.

    Wavefront ``e`` holds the furthest point on each diagonal reachable with ``e`` edits (Zhang et al., 2000). Each word
    scores 1 and each edit costs ``edit_cost``.
    """
    wavefront = {0: 0}
    edits = 0
    best = (0, 0, 0)
    best_score = 0.0
    while wavefront:
        next_wavefront: dict[int, int] = {}
        for diag, offset in wavefront.items():
            limit = min(limits[0], limits[1] - diag)
            if offset > limit:
                continue
            while (
                offset < limit
                and text[pos + step * offset]
                == source[source_pos + step * (offset + diag)]
            ):
                offset += 1
            score = offset + diag / 2 - (edits and edits * edit_cost)
            if score > best_score:
                best = (offset, offset + diag, edits)
                best_score = score
            if score > best_score - _MAX_STALLED_WAVES * edit_cost:
                for next_diag, next_offset in (
                    (diag, offset + 1),
                    (diag - 1, offset + 1),
                    (diag + 1, offset),
                ):
                    next_wavefront[next_diag] = max(
                        next_offset, next_wavefront.get(next_diag, 0)
                    )
        wavefront, edits = next_wavefront, edits + 1
    return best
