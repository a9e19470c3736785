"""Statistics of whole texts for the quality classifier, vectorised over Arrow columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from odometer.llm.texts import distinct, utf8, words

_LINE = np.zeros(256, bool)
_LINE[10] = True


def _class(text: bytes) -> np.ndarray:
    member = np.zeros(256, bool)
    member[list(text)] = True
    return member


#: Share of a text's bytes in each class.
BYTE_CLASSES = {
    "upper_case": _class(bytes(range(65, 91))),
    "digits": _class(b"0123456789"),
    "stops": _class(b".,;:"),
    "shouts": _class(b"!?"),
    "symbols": _class(b"#$%&*@^~|<>{}[]\\=+_/"),
    "beyond_ascii": _class(bytes(range(128, 256))),
}
NAMES = ["words", "word_bytes", "distinct_words", "repeated_words", "words_a_line", *BYTE_CLASSES]


def text_features(column: pa.Array) -> np.ndarray:
    """A row per text with the statistics of NAMES. An empty or null text has zeros throughout."""
    data, offsets = utf8(column)
    sizes = np.diff(offsets)

    def total(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[bounds])

    found = words(column)
    counts = np.diff(found.bounds)
    some = np.maximum(counts, 1)
    again = np.zeros(len(found.hashes), bool)
    again[1:] = found.hashes[1:] == found.hashes[:-1]
    again[found.bounds[:-1][counts > 0]] = False
    shares = [total(member[data], offsets) / np.maximum(sizes, 1) for member in BYTE_CLASSES.values()]
    return np.stack(
        [np.log1p(counts), sizes / some * (counts > 0), np.diff(distinct(found).bounds) / some, total(again, found.bounds) / some, counts / (total(_LINE[data], offsets) + 1), *shares],
        axis=1,
    )
