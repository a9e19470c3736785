"""Vectorised words and word shingles of Arrow text columns.

Texts are handled as UTF-8 bytes. A word is a run of bytes other than space, tab,
line feed, vertical tab, form feed and carriage return, with A-Z in lower case.
Every function works on whole texts; ``byte_slices`` keeps the work arrays small
by cutting a column into runs of rows, never by cutting a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

SLICE_BYTES = 4 << 20

# Byte -> byte with A-Z in lower case, and whether a byte belongs to a word.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_INSIDE = np.ones(256, bool)
_INSIDE[[9, 10, 11, 12, 13, 32]] = False


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and its row offsets into them (one more than rows); null reads as empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def byte_slices(batch: pa.RecordBatch, text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of rows holding about ``limit`` bytes of text; a longer text is a run of its own."""
    _, offsets = utf8(batch.column(text))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def distinct_runs(data: np.ndarray, cuts: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """The distinct byte strings data[cuts[i]:cuts[i+1]] and the number of each string in that list."""
    coded = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)]).dictionary_encode()
    _, offsets, values = coded.dictionary.buffers()
    ends = np.frombuffer(offsets, np.int64)[: len(coded.dictionary) + 1].tolist()
    values = values.to_pybytes()
    return [values[a:b] for a, b in zip(ends, ends[1:])], coded.indices.to_numpy()


@dataclass
class Words:
    """The words of some texts: ``hashes`` one by one, ``bounds`` the words of text i as bounds[i]:bounds[i+1]."""

    hashes: np.ndarray
    bounds: np.ndarray


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and the words of text i as bounds[i]:bounds[i+1]."""
    inside = _INSIDE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    at = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[at] = inside[at]  # a text's first byte never continues the text before it
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def words(column: pa.Array, fold: bool = True) -> Words:
    """64-bit hashes of every word of every text, with A-Z in lower case unless ``fold`` is off."""
    data, offsets = utf8(column)
    starts, ends, bounds = word_spans(data, offsets)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), bounds)
    cuts = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int64)
    distinct, number = distinct_runs((_FOLD[data] if fold else data)[_INSIDE[data]], cuts)
    return Words(np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))[number], bounds)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the 64-bit range (a bijection)."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


def shingles(found: Words, width: int) -> Words:
    """Hashes of every run of ``width`` words; a text with fewer words gives its whole sequence as one.

    A text without words gives none. Repeated shingles stay.
    """
    w, bounds = found.hashes, found.bounds
    n, counts = len(w), np.diff(bounds)
    left = np.repeat(bounds[1:], counts) - np.arange(n)  # words from here to the text's end
    total = np.minimum(left, width).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for j in range(min(width, n)):
        part = w[j:] * np.uint64((0xD6E8FEB86659FD93 * (2 * j + 1) + 2 * j * j) & 0xFFFFFFFFFFFFFFFF | 1)
        part[left[: n - j] <= j] = 0
        total[: n - j] += part
    whole = left >= width
    starts = bounds[:-1][counts > 0]
    whole[starts] = True
    kept = np.concatenate(([0], np.cumsum(whole)))
    return Words(mixed(total[whole]), kept[bounds])


def distinct(found: Words) -> Words:
    """Each text's distinct hashes in ascending order."""
    hashes = found.hashes.copy()
    for a, b in zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist()):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[found.bounds[:-1][np.diff(found.bounds) > 0]] = True
    return Words(hashes[new], np.concatenate(([0], np.cumsum(new)))[found.bounds])
