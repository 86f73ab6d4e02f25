"""Forward and backward recursions of hidden-state chains over many texts at once.

A recursion runs along a text, so numpy cannot speed up a single one.  Texts of one slice are therefore laid side by
side: step ``t`` handles the ``t``-th token of every text that is long enough.
"""

from __future__ import annotations

import numpy as np


def pieces(counts: np.ndarray, most: int) -> np.ndarray:
    """The bounds of texts (see :class:`Chains`) with further ones every ``most`` tokens; empty texts are left out."""
    lengths = np.diff(counts)
    parts = -(-lengths // most)
    first = np.repeat(counts[:-1], parts)
    place = np.arange(len(first)) - np.repeat(np.cumsum(parts) - parts, parts)
    return np.append(first + place * most, counts[-1])


class Chains:
    """Token order of a slice of texts: ``order`` lists tokens step by step, longest texts first."""

    def __init__(self, counts: np.ndarray):
        """``counts``: tokens before each text's end, starting with 0 (text ``i`` has ``counts[i]:counts[i + 1]``)."""
        lengths = np.diff(counts)
        self.texts = np.argsort(-lengths, kind="stable")
        starts = counts[:-1][self.texts]
        ends = np.sort(lengths)
        longest = int(ends[-1]) if len(ends) else 0
        self.active = len(ends) - np.searchsorted(ends, np.arange(longest), "right")
        self.bounds = np.concatenate(([0], np.cumsum(self.active)))
        self.order = np.empty(int(self.bounds[-1]), np.int64)
        for t, n in enumerate(self.active):
            self.order[self.bounds[t] : self.bounds[t + 1]] = starts[:n] + t

    def forward(self, start: np.ndarray, moves: np.ndarray, emit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """State probabilities given the text so far, and the scale of each step; ``emit`` and both are in ``order``.

        The logarithms of a text's scales sum to its log-likelihood.
        """
        states, scale = np.empty_like(emit), np.empty(len(emit))
        last = None
        for t, n in enumerate(self.active):
            at = slice(self.bounds[t], self.bounds[t + 1])
            now = emit[at] * (start if last is None else last[:n] @ moves)
            scale[at] = total = now.sum(1)
            now /= total[:, None]
            states[at] = last = now
        return states, scale

    def backward(self, moves: np.ndarray, emit: np.ndarray, scale: np.ndarray) -> np.ndarray:
        """What the rest of each text says about the states, scaled to match :meth:`forward`."""
        rest = np.ones_like(emit)
        for t in range(len(self.active) - 2, -1, -1):
            after = slice(self.bounds[t + 1], self.bounds[t + 2])
            ahead = emit[after] * rest[after] / scale[after, None]
            rest[self.bounds[t] : self.bounds[t] + self.active[t + 1]] = ahead @ moves.T
        return rest

    def moves(self, states: np.ndarray, rest: np.ndarray, moves: np.ndarray, emit: np.ndarray, scale: np.ndarray) -> np.ndarray:
        """Expected number of moves from each state to each."""
        ahead = emit * rest / scale[:, None]
        total = np.zeros_like(moves)
        for t in range(len(self.active) - 1):
            first, n = self.bounds[t], self.active[t + 1]
            total += states[first : first + n].T @ ahead[self.bounds[t + 1] : self.bounds[t + 2]]
        return total * moves
