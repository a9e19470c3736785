"""A generalised additive model with pairwise interactions, fitted by cyclic boosting.

Each feature has a lookup table over its quantile bins, and each chosen pair of features
one over coarser bins. Boosting visits the tables in turn; each visit adds a small tree
fitted to the current residuals. A prediction adds up one table entry per table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, PAIR_ROUNDS, RATE, RIDGE = 150, 60, 0.15, 1.0


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1]))


def _split(g: np.ndarray, h: np.ndarray) -> tuple[int, float]:
    """Best cut of a row of bins by residual sums ``g`` and weights ``h``: bins left of it, and the gain."""
    if len(g) < 2:
        return 0, 0.0
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gain = left_g**2 / (left_h + RIDGE) + (g.sum() - left_g) ** 2 / (h.sum() - left_h + RIDGE) - g.sum() ** 2 / (h.sum() + RIDGE)
    best = int(np.argmax(gain))
    return best + 1, float(gain[best])


def _line_tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """A tree of up to three leaves over one feature's bins, as a value per bin."""
    first, _ = _split(g, h)
    parts = [(0, first), (first, len(g))]
    cuts = [(a + s, gain) for a, b in parts if b > a for s, gain in [_split(g[a:b], h[a:b])] if 0 < s < b - a]
    ends = sorted({0, first, len(g), *([max(cuts, key=lambda c: c[1])[0]] if cuts else [])})
    out = np.zeros(len(g))
    for a, b in zip(ends, ends[1:]):
        out[a:b] = g[a:b].sum() / (h[a:b].sum() + RIDGE)
    return out


def _square_tree(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """A tree of four leaves over two features' bins: a cut of the rows, then one of the columns on either side."""
    out, gain = np.zeros(g.shape), 0.0
    first, _ = _split(g.sum(axis=1), h.sum(axis=1))
    for rows in (slice(0, first), slice(first, len(g))):
        cut, own = _split(g[rows].sum(axis=0), h[rows].sum(axis=0))
        gain += own
        for columns in (slice(0, cut), slice(cut, g.shape[1])):
            out[rows, columns] = g[rows, columns].sum() / (h[rows, columns].sum() + RIDGE)
    return out, gain


@dataclass
class AdditiveModel:
    base: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    coarse: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int, np.ndarray]] = field(default_factory=list)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total = np.full(len(x), self.base)
        for j, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[j], x[:, j], side="right")]
        for a, b, table in self.pairs:
            total += table[np.searchsorted(self.coarse[a], x[:, a], side="right"), np.searchsorted(self.coarse[b], x[:, b], side="right")]
        return _sigmoid(total)


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Fit to features ``x`` and labels ``y`` (0 or 1). With no rows or one class, every score is the smoothed label mean."""
    mean = (y.sum() + 0.5) / (len(y) + 1)
    model = AdditiveModel(base=float(np.log(mean / (1 - mean))))
    if len(np.unique(y)) < 2:
        return model
    features = range(x.shape[1])
    model.edges, model.coarse = [_edges(x[:, j], BINS) for j in features], [_edges(x[:, j], PAIR_BINS) for j in features]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    fine = [np.searchsorted(model.edges[j], x[:, j], side="right") for j in features]
    rough = [np.searchsorted(model.coarse[j], x[:, j], side="right") for j in features]
    score = np.full(len(y), model.base)
    for _ in range(ROUNDS):
        for j in features:
            p = _sigmoid(score)
            n = len(model.tables[j])
            step = RATE * _line_tree(np.bincount(fine[j], y - p, n), np.bincount(fine[j], p * (1 - p), n))
            model.tables[j] += step
            score += step[fine[j]]

    def square(a: int, b: int) -> tuple[np.ndarray, float, np.ndarray]:
        p, shape = _sigmoid(score), (len(model.coarse[a]) + 1, len(model.coarse[b]) + 1)
        cell = rough[a] * shape[1] + rough[b]
        sums = [np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in (y - p, p * (1 - p))]
        return *_square_tree(*sums), cell

    ranked = sorted(((square(a, b)[1], a, b) for a in features for b in features if a < b), reverse=True)[:PAIRS]
    model.pairs = [(a, b, np.zeros((len(model.coarse[a]) + 1, len(model.coarse[b]) + 1))) for _, a, b in ranked]
    for _ in range(PAIR_ROUNDS):
        for a, b, table in model.pairs:
            step, _, cell = square(a, b)
            table += RATE * step
            score += RATE * step.ravel()[cell]
    return model
