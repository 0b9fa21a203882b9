"""Streaming Viterbi segmentation of text into vocabulary pieces.

Texts are processed as a vectorized batch, one character per step. The window holds the best path to
each boundary from which a piece can still be completed, so it is never wider than the longest
piece. Once the backpointers of all these survivor paths converge on one boundary, the pieces up to
it are committed and their backpointers dropped. A vectorized step costs nearly as much for one text
as for hundreds, so the few longest texts use a scalar implementation of the same step instead.

A unigram model scores a path by its pieces' log probabilities. BPE scores are merge ranks, which
are not additive. However, the BPE output is the unique segmentation in which re-encoding any two
adjacent pieces yields the same two pieces. Allowing only such transitions reproduces it exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np

from searchtide.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_UNKNOWN_PENALTY = 10.0
_CHARS_PER_COMMIT = 32
_MAX_SCALAR_TEXTS = 24
_CACHE_BITS = 19
_STEP_CACHE_SIZE = 1 << 15
_ROOT, _UNKNOWN = 0, 1

# The window of one text: (score relative to the newest boundary, last piece, prefix) per survivor.
_ScalarWindow = tuple[tuple[float, int, int], ...]


class _SurvivorWindow(NamedTuple):
    """Survivor paths of all texts: the best path to a boundary and the prefix consumed since."""

    text: np.ndarray
    score: np.ndarray
    last: np.ndarray
    prefix: np.ndarray


class StreamingViterbi:
    """A per-task segmenter. Pieces are identified by their index in ``prefixes``.

    Any single character is a valid piece, even if it is out of vocabulary.
    """

    def __init__(self, scores: Mapping[str, float], merges: bool) -> None:
        proper_prefixes = {
            piece[:end] for piece in scores for end in range(1, len(piece))
        }
        # Texts never contain a lone surrogate, so one can represent characters that are in no piece.
        prefixes = [
            "",
            "\ud800",
            *sorted({*scores, *proper_prefixes, *"".join(scores)}),
        ]
        self.prefixes = prefixes
        prefix_index = {prefix: idx for idx, prefix in enumerate(prefixes)}
        can_grow = [prefix in proper_prefixes for prefix in prefixes]
        can_end = [prefix in scores or len(prefix) == 1 for prefix in prefixes]
        is_valid_pair = _make_bpe_pair_check(scores)
        unknown_score = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY

        def extend(prefix: int, char: int) -> int:
            return prefix_index.get(prefixes[prefix] + chr(char), _ROOT)

        def step_score(last: int, piece: int) -> float:
            if merges:
                return (
                    0.0 if is_valid_pair(prefixes[last], prefixes[piece]) else -math.inf
                )
            return scores.get(prefixes[piece], unknown_score)

        self._sizes = np.array([len(prefix) for prefix in prefixes])
        self._can_grow = np.array(can_grow)
        self._can_end = np.array(can_end)
        self._extend = _memoize_vectorized(extend, int)
        self._advance_alone = _make_scalar_step(extend, step_score, can_grow, can_end)
        if merges:
            self._step_score = _memoize_vectorized(step_score, float)
        else:
            piece_scores = np.array(
                [step_score(_ROOT, piece) for piece in range(len(prefixes))]
            )
            self._step_score = lambda last, piece: piece_scores[piece]

    def segment(
        self, chars: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Segment concatenated texts, yielding committed pieces and their last characters' indices."""
        order = np.argsort(-np.diff(bounds), kind="stable")
        starts = bounds[order]
        lengths = np.diff(bounds)[order]
        n_scalar = np.count_nonzero(lengths[:_MAX_SCALAR_TEXTS] > _CHARS_PER_COMMIT)
        for start, length in zip(
            starts[:n_scalar].tolist(), lengths[:n_scalar].tolist()
        ):
            yield from self._alone(chars, start, start + length)
        yield from self._side_by_side(chars, starts[n_scalar:], lengths[n_scalar:])

    def _alone(
        self, chars: np.ndarray, base: int, stop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Segment ``chars[base:stop]`` with scalar steps.

        Boundaries are relative to ``base``, the last committed boundary.
        """
        window, last, backptrs, length_of = (), _ROOT, [], self._sizes.item
        while (begin := base + len(backptrs)) < stop:
            end = min(begin + max(_CHARS_PER_COMMIT, len(backptrs)), stop)
            for char in chars[begin:end].tolist():
                window, last = self._advance_alone(window, last, char)
                backptrs.append(last)
            frontier = {
                len(backptrs),
                *(
                    len(backptrs) - length_of(prefix)
                    for *_, prefix in window
                    if end < stop
                ),
            }
            while len(frontier) > 1:
                frontier.remove(latest := max(frontier))
                frontier.add(latest - length_of(backptrs[latest - 1]))
            boundary = convergence = frontier.pop()
            positions = []
            while boundary:
                positions.append(boundary - 1)
                boundary -= length_of(backptrs[boundary - 1])
            if positions:
                yield np.array([backptrs[pos] for pos in positions]), base + np.array(
                    positions
                )
            backptrs, base = backptrs[convergence:], base + convergence

    def _side_by_side(
        self, chars: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Segment a batch of texts with vectorized steps. Texts must be sorted longest first."""
        n_active = np.append(len(lengths) - np.cumsum(np.bincount(lengths)), 0)
        score = np.zeros(n_active[0])
        last = np.full(n_active[0], _ROOT)
        window = _SurvivorWindow(last[:0], score[:0], last[:0], last[:0])
        # Row r of the backpointers holds the last pieces of the best paths to boundary base + r + 1.
        backptrs = np.empty((0, n_active[0]), np.int32)
        base = 0
        committed = np.zeros(n_active[0], int)
        while count := n_active[begin := base + len(backptrs)]:
            end = min(begin + max(_CHARS_PER_COMMIT, len(backptrs)), lengths[0])
            backptrs = np.vstack(
                [backptrs[:, :count], np.empty((end - begin, count), np.int32)]
            )
            for pos in range(begin, end):
                next_chars = chars[starts[: n_active[pos]] + pos]
                window, score, last = self._advance(
                    window, score, last, next_chars, n_active[pos + 1]
                )
                backptrs[pos - base, : len(last)] = last
            convergence = self._convergence(
                window, np.minimum(lengths[:count], end), backptrs, base
            )
            texts, boundary = np.arange(count), convergence
            while (is_pending := boundary > committed[texts]).any():
                texts = texts[is_pending]
                boundary = boundary[is_pending]
                pieces = backptrs[boundary - base - 1, texts]
                yield pieces, starts[texts] + boundary - 1
                boundary = boundary - self._sizes[pieces]
            committed = convergence
            new_base = convergence[: n_active[end]].min(initial=end)
            backptrs = backptrs[new_base - base :]
            base = new_base

    def _advance(
        self,
        window: _SurvivorWindow,
        score: np.ndarray,
        last: np.ndarray,
        next_chars: np.ndarray,
        n_continuing: int,
    ) -> tuple[_SurvivorWindow, np.ndarray, np.ndarray]:
        """Consume one character per text; return the new window and best paths to the new boundary."""
        count = len(next_chars)
        new_paths = np.arange(count), score[:count], last[:count], np.full(count, _ROOT)
        text, score, last, prefix = map(np.concatenate, zip(new_paths, window))
        prefix = self._extend(prefix, next_chars[text])
        np.maximum(prefix[:count], _UNKNOWN, out=prefix[:count])
        complete = np.flatnonzero(self._can_end[prefix])
        texts = text[complete]
        totals = score[complete] + self._step_score(last[complete], prefix[complete])
        best_score = np.full(count, -np.inf)
        best_idx = np.zeros(count, int)
        np.maximum.at(best_score, texts, totals)
        # Older survivors have higher indices, so ties are broken in favour of the longest last piece.
        np.maximum.at(best_idx, texts, complete * (totals == best_score[texts]))
        active = np.flatnonzero(self._can_grow[prefix] & (text < n_continuing))
        return (
            _SurvivorWindow(text[active], score[active], last[active], prefix[active]),
            best_score,
            prefix[best_idx],
        )

    def _convergence(
        self, window: _SurvivorWindow, ends: np.ndarray, backptrs: np.ndarray, base: int
    ) -> np.ndarray:
        """Return, for each text, the latest boundary shared by all of its survivor paths."""
        texts = np.concatenate([window.text, window.text])
        boundary = ends[texts] - np.pad(
            self._sizes[window.prefix], (0, len(window.text))
        )
        convergence = ends.copy()
        while True:
            np.minimum.at(convergence, texts, boundary)
            ahead = np.flatnonzero(boundary > convergence[texts])
            if not len(ahead):
                return convergence
            boundary[ahead] -= self._sizes[
                backptrs[boundary[ahead] - base - 1, texts[ahead]]
            ]


def _make_scalar_step(
    extend: Callable[[int, int], int],
    step_score: Callable[[int, int], float],
    can_grow: list[bool],
    can_end: list[bool],
) -> Callable[[_ScalarWindow, int, int], tuple[_ScalarWindow, int]]:
    """Build a memoized ``_advance`` for one text. Relative scores let repetitive text hit the cache."""
    step_score = lru_cache(_STEP_CACHE_SIZE)(step_score)

    @lru_cache(_STEP_CACHE_SIZE)
    def advance(
        window: _ScalarWindow, last: int, char: int
    ) -> tuple[_ScalarWindow, int]:
        candidates = [(0.0, last, max(extend(_ROOT, char), _UNKNOWN))]
        candidates += [
            (score, prev, extend(prefix, char)) for score, prev, prefix in window
        ]
        best_score, _, best_piece = max(
            (score + step_score(prev, prefix), age, prefix)
            for age, (score, prev, prefix) in enumerate(candidates)
            if can_end[prefix]
        )
        survivors = [
            (score - best_score, prev, extended)
            for score, prev, extended in candidates
            if can_grow[extended]
        ]
        return tuple(survivors), best_piece

    return advance


def _make_bpe_pair_check(scores: Mapping[str, float]) -> Callable[[str, str], bool]:
    """Build a predicate for whether BPE-encoding two concatenated pieces yields the same two pieces.

    Merges are applied best rank first, with ties going to the leftmost pair.
    """
    no_merge = -math.inf

    @cache
    def merge_history(piece: str) -> list[tuple[str, str, float]]:
        """Return ``(first part, last part, merge rank)`` before each merge within a piece."""
        parts, steps = list(piece), []
        while True:
            ranks = [scores.get(a + b, no_merge) for a, b in zip(parts, parts[1:])]
            steps.append(
                (parts[0], parts[-1], best_rank := max(ranks, default=no_merge))
            )
            if best_rank == no_merge:
                return steps
            idx = ranks.index(best_rank)
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]

    def is_valid_pair(prev_piece: str, piece: str) -> bool:
        right, i, j = merge_history(piece), 0, 0
        if not prev_piece or right[-1][0] != piece:
            return right[-1][0] == piece
        left = merge_history(prev_piece)
        while True:
            (_, left_tail, left_rank), (right_head, _, right_rank) = left[i], right[j]
            cross_rank = scores.get(left_tail + right_head, no_merge)
            if left_rank < cross_rank >= right_rank:
                return False
            if left_rank == right_rank == no_merge:
                return True
            i, j = (i + 1, j) if left_rank >= right_rank else (i, j + 1)

    return is_valid_pair


def _memoize_vectorized(
    func: Callable[[int, int], float], dtype: type
) -> Callable[..., np.ndarray]:
    """Vectorize a function of two small integers, memoized in a fixed-size direct-mapped cache."""
    keys = np.full(1 << _CACHE_BITS, -1)
    values = np.zeros(1 << _CACHE_BITS, dtype)

    def look_up(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        query_keys = first << 32 | second
        slots = query_keys * 0x1E3779B97F4A7C15 >> 64 - _CACHE_BITS
        results = values[slots]
        misses = np.flatnonzero(keys[slots] != query_keys)
        if len(misses):
            missing_keys, inverse = np.unique(query_keys[misses], return_inverse=True)
            computed = [func(*divmod(key, 1 << 32)) for key in missing_keys.tolist()]
            results[misses] = np.array(computed)[inverse]
            keys[slots[misses]], values[slots[misses]] = (
                query_keys[misses],
                results[misses],
            )
        return results

    return look_up
