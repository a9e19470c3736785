"""Elias-Fano coded monotone sequences and a three-level n-gram trie made of them."""

from __future__ import annotations

import tempfile

import numpy as np

CHUNK = 1 << 16


def mapped(array: np.ndarray) -> np.ndarray:
    """The array as a read-only map of a file without a name, which ends with the last reference to it."""
    if not array.size:
        return array
    with tempfile.TemporaryFile() as file:
        array.tofile(file)
        file.flush()
        return np.memmap(file, array.dtype, "r", shape=array.shape)


def changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it; the first does."""
    return np.append(True, values[1:] != values[:-1])[: len(values)]


class EliasFano:
    """Ascending unsigned values: low bits side by side, high bits in unary, both memory-mapped.

    The first value of every chunk is kept as it is; it also gives the place of the
    chunk's high bits, so that a search decodes only the chunks it lands in.
    """

    def __init__(self, values: np.ndarray):
        values = values.astype(np.uint64)
        self.n = len(values)
        self.heads = values[::CHUNK].copy()
        most = int(values[-1]) if self.n else 0
        self.bits = max((most // max(self.n, 1)).bit_length() - 1, 0)
        low = [self._packed(values[i : i + CHUNK]) for i in range(0, self.n, CHUNK)]
        self.low = mapped(np.concatenate(low) if low else np.zeros(0, np.uint8))
        high = np.zeros((most >> self.bits) + self.n + 1, bool)
        high[(values >> np.uint64(self.bits)).astype(np.int64) + np.arange(self.n)] = True
        self.high = mapped(np.packbits(high))

    def _packed(self, values: np.ndarray) -> np.ndarray:
        bytes_ = values.astype(">u8").view(np.uint8).reshape(-1, 8)
        return np.packbits(np.unpackbits(bytes_, axis=1)[:, 64 - self.bits :].ravel())

    def chunk(self, k: int) -> np.ndarray:
        """The values of chunk ``k``."""
        first, n = k * CHUNK, min(CHUNK, self.n - k * CHUNK)
        start = (int(self.heads[k]) >> self.bits) + first
        end = (int(self.heads[k + 1]) >> self.bits) + first + CHUNK if k + 1 < len(self.heads) else len(self.high) * 8
        ones = np.flatnonzero(np.unpackbits(self.high[start // 8 : end // 8 + 1]))
        high = ones[ones >= start % 8][:n] + start // 8 * 8 - np.arange(first, first + n)
        size = CHUNK * self.bits // 8
        bits = np.zeros((n, 64), np.uint8)
        if self.bits:
            bits[:, 64 - self.bits :] = np.unpackbits(self.low[k * size : (k + 1) * size], count=n * self.bits).reshape(n, self.bits)
        return np.packbits(bits, axis=1).view(">u8").ravel().astype(np.uint64) | high.astype(np.uint64) << np.uint64(self.bits)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Position of each wanted value, -1 where it is absent."""
        out = np.full(len(wanted), -1, np.int64)
        if self.n:
            order = np.argsort(wanted)
            chunk = np.searchsorted(self.heads, wanted[order], side="right") - 1
            edges = np.searchsorted(chunk, np.arange(len(self.heads) + 1))
            for k in np.flatnonzero(np.diff(edges)):
                own = order[edges[k] : edges[k + 1]]
                values = self.chunk(k)
                at = np.minimum(np.searchsorted(values, wanted[own]), len(values) - 1)  # the successor
                out[own] = np.where(values[at] == wanted[own], at + k * CHUNK, -1)
        return out

    def at(self, positions: np.ndarray) -> np.ndarray:
        """The values at these positions."""
        out = np.zeros(len(positions), np.uint64)
        chunk = positions // CHUNK
        for k in np.flatnonzero(np.bincount(chunk)):
            own = np.flatnonzero(chunk == k)
            out[own] = self.chunk(k)[positions[own] - k * CHUNK]
        return out


class Level:
    """The children of every node of the level above, and a pointer from each node to its first child.

    Children are 32-bit hashes, ascending within a node. Each is stored as its distance
    from the last child of the node before, so that both the pointers and the children are
    ascending sequences.
    """

    def __init__(self, starts: np.ndarray, children: np.ndarray):
        """``starts``: position of each node's first child; every node has one."""
        edges = np.append(starts, len(children))
        value = children.astype(np.uint64) + np.uint64(1)
        past = np.concatenate((np.zeros(1, np.uint64), np.cumsum(value[edges[1:] - 1], dtype=np.uint64)))
        self.pointers = EliasFano(edges)
        self.children = EliasFano(value + np.repeat(past[:-1], np.diff(edges)))

    def find(self, parents: np.ndarray, children: np.ndarray) -> np.ndarray:
        """Position of each child of the parent at the given position; -1 where it, or the parent (-1), is absent."""
        out = np.full(len(parents), -1, np.int64)
        known = np.flatnonzero(parents >= 0)
        first, end = self.pointers.at(np.concatenate((parents[known], parents[known] + 1))).astype(np.int64).reshape(2, -1)
        past = np.zeros(len(known), np.uint64)
        past[first > 0] = self.children.at(first[first > 0] - 1)
        at = self.children.find(past + children[known].astype(np.uint64) + np.uint64(1))
        out[known] = np.where((at >= first) & (at < end), at, -1)
        return out


class Trie:
    """Counts of words, of pairs (word, word before it) and of triples (with the word before that).

    Words are 64-bit hashes, those before them 32-bit ones.
    """

    def __init__(self, words: np.ndarray, before: np.ndarray, earlier: np.ndarray, counts: np.ndarray):
        """A row per triple, in ascending order of word, ``before`` and ``earlier``; triples may repeat."""
        new_word = changes(words)
        new_pair = new_word | changes(before)
        new_triple = new_pair | changes(earlier)
        starts = [np.flatnonzero(x) for x in (new_word, new_pair, new_triple)]
        self.words = EliasFano(words[starts[0]])
        self.pairs = Level(np.searchsorted(starts[1], starts[0]), before[starts[1]])
        self.triples = Level(np.searchsorted(starts[2], starts[1]), earlier[starts[2]])
        sums = [np.add.reduceat(counts, x, dtype=np.int64) if len(x) else np.zeros(0, np.int64) for x in starts]
        self.counts = [mapped(x.astype(np.min_scalar_type(x.max(initial=0)))) for x in sums]

    def count(self, level: int, at: np.ndarray) -> np.ndarray:
        """Counts of the nodes at these positions of a level (0 to 2); 0 for -1."""
        out = np.zeros(len(at), np.int64)
        out[at >= 0] = self.counts[level][at[at >= 0]]
        return out
