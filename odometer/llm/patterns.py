"""Which document lengths share a sequence: patterns fitted to a length histogram.

Works on counts per length alone, so its cost depends on the sequence length and not on
the number of documents.
"""

from __future__ import annotations

import numpy as np

#: Three-document patterns kept for each shortest length, those whose rarest length is most frequent.
TRIPLES = 6
STEPS = 400


def full_patterns(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Patterns of two and three present lengths that fill the capacity exactly; 0 stands for no document."""
    a = np.arange(1, capacity // 2 + 1)
    found = [np.stack((a, capacity - a, np.zeros_like(a)), axis=1)]
    for a in range(1, capacity // 3 + 1):
        b = np.arange(a, (capacity - a) // 2 + 1)
        triple = np.stack((np.full_like(b, a), b, capacity - a - b), axis=1)
        best = np.argsort(-counts[triple].min(axis=1), kind="stable")[:TRIPLES]
        found.append(triple[best])
    patterns = np.concatenate(found)
    return patterns[((patterns == 0) | (counts[patterns] > 0)).all(axis=1)]


def repeats(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-negative least squares: how often each pattern should occur so that its lengths use up the counts.

    Accelerated projected gradient; the step is the inverse of a bound on the curvature.
    """
    scale = max(counts.max(), 1)
    target = counts / scale
    target[0] = 0

    def used(x: np.ndarray) -> np.ndarray:
        total = np.zeros(len(counts))
        for j in range(patterns.shape[1]):
            total += np.bincount(patterns[:, j], weights=x, minlength=len(counts))
        total[0] = 0
        return total

    step = 1 / (patterns.shape[1] * max(used(np.ones(len(patterns))).max(), 1))
    x = y = np.zeros(len(patterns))
    t = 1.0
    for _ in range(STEPS):
        new = np.maximum(y - step * (used(y) - target)[patterns].sum(axis=1, where=patterns > 0), 0)
        t, last = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        y = new + (last - 1) / t * (new - x)
        x = new
    return x * scale


def fill(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns with their repeat counts that hold every document, ``counts[n]`` of them being n tokens long.

    Triples of short documents can leave too few of them for the long ones. So the plan is
    made with all patterns, with those that hold a document of over half the capacity, and
    with pairs alone, and the one with the fewest sequences is taken.
    """
    patterns = full_patterns(counts, capacity)
    choices = [patterns, patterns[patterns.max(axis=1, initial=0) > capacity // 2], patterns[patterns[:, 2] == 0]]
    return min((fill_with(x, counts, capacity) for x in choices), key=lambda plan: sum(n for _, n in plan))


def fill_with(patterns: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """The plan that uses the given patterns.

    The fitted patterns, rounded down, come first. What they leave is packed by best fit
    from the longest length: each free space takes the longest length that fits, and a
    pattern repeats as long as its lengths last.
    """
    left = counts.astype(np.int64).copy()
    left[0] = 0
    plan: list[tuple[tuple[int, ...], int]] = []

    def take(lengths: tuple[int, ...], most: int | None = None) -> None:
        n = min(int(left[x]) // lengths.count(x) for x in lengths)
        n = n if most is None else min(n, most)
        if n > 0:
            plan.append((lengths, n))
            np.subtract.at(left, list(lengths), n)

    if left[capacity]:
        take((capacity,))
    if len(patterns):
        fitted = np.floor(repeats(patterns, left) + 1e-6).astype(np.int64)
        for i in np.argsort(-fitted, kind="stable"):
            if fitted[i]:
                take(tuple(int(x) for x in patterns[i] if x), int(fitted[i]))
    while left.any():
        lengths, room, free = [], capacity, left.copy()
        while len(fits := np.flatnonzero(free[: room + 1])):
            lengths.append(int(fits[-1]))
            room -= lengths[-1]
            free[lengths[-1]] -= 1
        take(tuple(lengths))
    return plan
