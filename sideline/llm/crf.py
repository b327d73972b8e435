"""A linear-chain conditional random field with two tags, over many texts at once.

A word's features are hashed slots of a weight table; their sum is the score of
tag 1 over tag 0 at that word. Forward and backward sums run word by word, each
step over all texts that are long enough, so cost does not depend on text count.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

SLOTS = 1 << 20


class Crf(NamedTuple):
    weights: np.ndarray
    bias: float
    moves: np.ndarray


def marginals(scores: np.ndarray, first: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of tag 1 at each word, and the expected count of each move
    between tags. ``first[i]:first[i + 1]`` are the words of text i. ``moves`` are
    the scores of going from one tag (row) to the next (column)."""
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = first[:-1][order], lengths[order]
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(1, longest + 1), side="right")
    (a, b), (c, d) = np.exp(moves)
    odds = np.exp(np.clip(scores, -30, 30))
    # ahead: odds of tag 1 at a word given the words so far. behind: odds of what
    # follows, for tag 1 over tag 0.
    ahead, behind = odds.copy(), np.ones_like(odds)
    for step in range(1, longest):
        at = begins[: active[step]] + step
        before = ahead[at - 1]
        ahead[at] = odds[at] * (b + before * d) / (a + before * c)
    for step in range(longest - 1, 0, -1):
        at = begins[: active[step]] + step
        after = odds[at] * behind[at]
        behind[at - 1] = (c + d * after) / (a + b * after)
    both = ahead * behind
    inner = np.ones(len(scores), dtype=bool)
    inner[first[:-1][np.diff(first) > 0]] = False
    at = np.flatnonzero(inner)
    before, after = ahead[at - 1], odds[at] * behind[at]
    joint = np.stack([np.full(len(at), a), b * after, c * before, d * before * after])
    joint = (joint / joint.sum(axis=0)).sum(axis=1) if len(at) else np.zeros(4)
    return both / (1 + both), joint.reshape(2, 2)


def score_words(model: Crf, features: np.ndarray) -> np.ndarray:
    """Scores of words given their slots, one row a feature kind."""
    return sum(model.weights[row] for row in features) + model.bias


def fit(features: np.ndarray, first: np.ndarray, tags: np.ndarray, rounds: int = 30, rate: float = 0.5, prior: float = 1e-6) -> Crf:
    """Maximum likelihood with a quadratic prior, by AdaGrad over all texts."""
    weights, bias, moves = np.zeros(SLOTS, dtype=np.float64), -2.0, np.zeros((2, 2))
    used, place = np.unique(features, return_inverse=True)
    place, part = place.reshape(features.shape), np.zeros(len(used))
    seen, seen_bias, seen_moves = np.full(len(used), 1e-8), 1e-8, np.full((2, 2), 1e-8)
    inner = np.ones(len(tags), dtype=bool)
    inner[first[:-1][np.diff(first) > 0]] = False
    at = np.flatnonzero(inner)
    told = np.bincount(2 * tags[at - 1] + tags[at], minlength=4).reshape(2, 2)
    for _ in range(rounds):
        chance, joint = marginals(sum(part[row] for row in place) + bias, first, moves)
        error = (tags - chance) / len(tags)
        slope = sum(np.bincount(row, weights=error, minlength=len(used)) for row in place) - prior * part
        slope_moves, slope_bias = (told - joint) / len(tags), error.sum()
        seen, seen_bias, seen_moves = seen * 0.9 + slope**2, seen_bias * 0.9 + slope_bias**2, seen_moves * 0.9 + slope_moves**2
        part += rate * slope / np.sqrt(seen + 1e-14)
        bias += rate * slope_bias / np.sqrt(seen_bias)
        moves = moves + rate * slope_moves / np.sqrt(seen_moves)
    weights[used] = part
    return Crf(weights.astype(np.float32), float(bias), moves)
