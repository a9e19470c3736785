"""Simple-8b coding of unsigned integers into 64-bit words, vectorised over blocks.

A word's top four bits are its selector, the other 60 hold as many values of equal width
as fit. Values come in blocks of 128, each starting on a new word, so a reader can start
at any block. Selector 0 is the escape for values of 60 bits and more: its word holds the
position of the value in a list of full-width values behind the words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK = 128
#: Values per word and their bits, by selector from 1.
PACKINGS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60)]
_COUNT = np.array([1, *(c for c, _ in PACKINGS)])


@dataclass
class Packed:
    """``words``, the first word of each block in ``blocks``, the ``escapes`` and the number of values ``n``."""

    words: np.ndarray
    blocks: np.ndarray
    escapes: np.ndarray
    n: int


def pack(values: np.ndarray) -> Packed:
    """Code the values, taking for each word the most values that fit."""
    n = len(values)
    rows = -(-n // BLOCK)
    grid = np.zeros((rows, BLOCK + PACKINGS[0][0]), np.uint64)  # zeros behind a block fill its last word
    full = np.zeros(rows * BLOCK, np.uint64)
    full[:n] = values
    grid[:, :BLOCK] = full.reshape(rows, BLOCK)
    narrowest = np.zeros(grid.shape, np.uint8)  # for each value, the first packing wide enough
    for _, bits in PACKINGS:
        wide = grid >> np.uint64(bits) != 0
        if not wide.any():
            break
        narrowest += wide
    chosen, window = np.zeros((rows, BLOCK), np.uint8), 1
    for selector in range(len(PACKINGS), 0, -1):
        while window < PACKINGS[selector - 1][0]:  # widen to the values that a word of this packing holds
            step = min(window, PACKINGS[selector - 1][0] - window)
            narrowest, window = np.maximum(narrowest[:, :-step], narrowest[:, step:]), window + step
        fits = narrowest[:, :BLOCK] < selector
        if not fits.any():
            break
        np.copyto(chosen, selector, where=fits)
    row, at, found = np.arange(rows), np.zeros(rows, np.int64), []
    while len(row):
        selector = chosen[row, at]
        found.append((row, at, selector))
        at = at + _COUNT[selector]
        row, at = row[at < BLOCK], at[at < BLOCK]
    if not found:
        return Packed(*(np.zeros(0, np.uint64),) * 3, 0)
    row, at, selector = map(np.concatenate, zip(*found))
    order = np.argsort(row, kind="stable")
    row, at, selector = row[order], at[order], selector[order]
    words = selector.astype(np.uint64) << np.uint64(60)
    flat, first = grid.ravel(), row * grid.shape[1] + at
    for s in np.unique(selector):
        own = np.flatnonzero(selector == s)
        if s == 0:
            escapes = flat[first[own]]
            words[own] = np.arange(len(own), dtype=np.uint64)
            continue
        count, bits = PACKINGS[s - 1]
        place, coded = first[own], words[own]
        for j in range(count):
            coded |= flat[place + j] << np.uint64(bits * j)
        words[own] = coded
    return Packed(words, np.searchsorted(row, np.arange(rows)).astype(np.uint64), escapes if (selector == 0).any() else np.zeros(0, np.uint64), n)


def unpack(packed: Packed) -> np.ndarray:
    """The values, as 64-bit unsigned integers."""
    words, blocks = packed.words, packed.blocks.astype(np.int64)
    out = np.zeros(len(blocks) * BLOCK, np.uint64)
    if not len(words):
        return out
    selector = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(_COUNT[selector])
    starts = ends - _COUNT[selector]
    block = np.repeat(np.arange(len(blocks)), np.diff(np.append(blocks, len(words))))
    within = starts - starts[blocks][block]
    for s in np.unique(selector):
        own = np.flatnonzero(selector == s)
        if s == 0:
            out[block[own] * BLOCK + within[own]] = packed.escapes[words[own].astype(np.int64)]
            continue
        count, bits = PACKINGS[s - 1]
        for j in range(count):
            real = own[within[own] + j < BLOCK]
            out[block[real] * BLOCK + within[real] + j] = words[real] >> np.uint64(bits * j) & np.uint64((1 << bits) - 1)
    return out[: packed.n]
