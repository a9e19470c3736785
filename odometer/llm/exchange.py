"""Find hashes that several texts have in common, whatever the size of the corpus.

Texts send their hashes to groups, each small enough for one task, and get back only those
that others sent too. Numbers travel as binary values, a row per slice of texts and group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from odometer.llm.texts import byte_slices, mixed


def packed(numbers: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """numbers[cuts[i]:cuts[i+1]] as binary values."""
    numbers = np.ascontiguousarray(numbers)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer((cuts * numbers.itemsize).astype(np.int32)), pa.py_buffer(numbers)])


def unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """All numbers of a column of ``packed`` values."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def dealt(hashes: np.ndarray, groups: int) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Order of the hashes by group, the groups that occur, and their bounds."""
    place = mixed(hashes) % np.uint64(groups)
    order = np.argsort(place, kind="stable")
    found, start = np.unique(place[order], return_index=True)
    return order, pa.array(found.astype(np.int32)), np.append(start, len(order))


def found_again(hashes: np.ndarray, keys: np.ndarray, once_per_key: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs whose hash occurs again, and how often it occurs."""
    order = np.lexsort((keys, hashes))
    hashes, keys = hashes[order], keys[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (keys[1:] != keys[:-1]))[: len(hashes)]
    if once_per_key:
        hashes, keys, new = hashes[new], keys[new], new[new]
    starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)])
    sizes = np.diff(np.append(starts, len(hashes)))
    times = np.repeat(sizes, sizes)
    kept = new & (times > 1)
    return keys[kept], hashes[kept], times[kept]


def shared_hashes(texts: DataFrame, read: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]], groups: int, once_per_key: bool) -> DataFrame:
    """Every distinct pair of ``key`` and ``hash`` whose hash is found again, with ``n``, its occurrences.

    ``read`` gives the hashes of a slice of texts and the key of each. A hash counts once
    for a key, or every time.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch):
                hashes, keys = read(part)
                order, found, cuts = dealt(hashes, groups)
                yield pa.record_batch([found, packed(hashes[order], cuts), packed(keys[order], cuts)], ["group", "hashes", "keys"])

    def find(table: pa.Table) -> pa.Table:
        keys, hashes, n = found_again(unpacked(table.column("hashes"), np.int64), unpacked(table.column("keys"), np.int64), once_per_key)
        return pa.table({"key": keys, "hash": hashes, "n": n})

    return texts.mapInArrow(send, "group int, hashes binary, keys binary").groupBy("group").applyInArrow(find, "key long, hash long, n long")
