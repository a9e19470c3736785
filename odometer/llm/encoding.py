"""Token ids of whole text columns with a ``tokenizers`` vocabulary file.

Such a tokenizer first cuts a text into pieces at white space and punctuation and then
encodes each piece on its own. ``Encoder`` cuts at a subset of those places, found with
vectorised byte tests, has the library encode each distinct piece once, and keeps the
result; ids are those the library gives for the whole text. It knows two splitting rules.
With any other, every text is one piece.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from odometer.llm.texts import distinct_runs, utf8

#: Pieces an encoder keeps. Beyond it the kept ones are dropped and learned anew.
KEPT_PIECES = 800_000

# The splitting rules whose pieces ``cuts`` never breaks: one that keeps the blank before a
# word, and one that drops white space, lower-cases, and has every digit stand alone.
KEEPS_BLANKS = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
DROPS_BLANKS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: A digit that stands between pieces when many are encoded at once.
BETWEEN = "²"

# Where a text may be cut: before a space, line feed or one of . , ; : ! ? that follows an
# ASCII letter or digit or a Latin letter of two bytes, and between one of those marks and a
# space. No piece of the two rules spans such a place, and no special token's text holds one.
_PLAIN = np.zeros(256, bool)
_PLAIN[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
_MARK = np.zeros(256, bool)
_MARK[list(b".,;:!?")] = True
_BLANK = np.zeros(256, bool)
_BLANK[list(b" \n")] = True
# What a rule that drops blanks and lower-cases cannot tell apart.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[10] = 32


def cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Start positions of the pieces of all texts, each text's start included."""
    plain = _PLAIN[data]
    latin = (data[:-1] >= 0xC3) & (data[:-1] <= 0xC8) & (data[1:] >= 0x80) & (data[1:] < 0xC0)
    latin &= ~((data[:-1] == 0xC3) & ((data[1:] == 0x97) | (data[1:] == 0xB7)))  # the signs for times and division
    latin &= ~((data[:-1] == 0xC4) & (data[1:] == 0xB0))  # capital I with a dot: in lower case the dot joins a mark behind it
    plain[1:] |= latin
    blank, mark = _BLANK[data], _MARK[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (blank[1:] & (plain[:-1] | mark[:-1])) | (mark[1:] & plain[:-1])
    cut[offsets] = True
    cut[-1] = False
    return np.flatnonzero(cut)


class Encoder:
    """Encodes text columns with the tokenizer file at ``path``, without special tokens added."""

    def __init__(self, path: str, kept: int = KEPT_PIECES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a process per core
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        rule = json.loads(self.library.to_str())
        split, normal = rule["pre_tokenizer"] or {}, rule["normalizer"]
        steps = split.get("pretokenizers", [{}])
        self.drops_blanks = steps[0].get("pattern") == {"Regex": DROPS_BLANKS} and normal is not None and [x["type"] for x in normal.get("normalizers", [])] == ["NFC", "Replace", "Lowercase"]
        self.cuts = self.drops_blanks or (split == KEEPS_BLANKS and normal is None)
        between = self.library.encode(BETWEEN, add_special_tokens=False).ids
        self.between = between[0] if self.drops_blanks and len(between) == 1 else None
        self.limit = kept
        self.forget()

    def forget(self) -> None:
        self.number: dict[bytes, int] = {}
        self.lengths = np.zeros(1 << 16, np.int32)
        self.starts = np.zeros(1 << 16, np.int64)
        self.ids = np.zeros(1 << 18, np.uint32)
        self.used = 0

    def library_ids(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The library's ids of each piece, one after another, and their numbers; all at once where a digit can part them."""
        text = BETWEEN.encode().join(pieces).decode()
        if self.between is None or text.count(BETWEEN) != len(pieces) - 1:
            found = [x.ids for x in self.library.encode_batch_fast([x.decode() for x in pieces], add_special_tokens=False)]
            sizes = np.fromiter(map(len, found), np.int32, len(found))
            return np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())), sizes
        ids = np.array(self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
        parted = ids == self.between
        return ids[~parted], np.diff(np.concatenate(([-1], np.flatnonzero(parted), [len(ids)]))) - 1

    def learn(self, pieces: list[bytes]) -> None:
        """Have the library encode pieces it has not seen."""
        for i in range(0, len(pieces), 4096):
            part = pieces[i : i + 4096]
            ids, sizes = self.library_ids(part)
            n = len(self.number)
            while n + len(part) > len(self.lengths):
                self.lengths, self.starts = np.concatenate((self.lengths, self.lengths)), np.concatenate((self.starts, self.starts))
            while self.used + len(ids) > len(self.ids):
                self.ids = np.concatenate((self.ids, self.ids))
            self.lengths[n : n + len(part)] = sizes
            self.starts[n : n + len(part)] = self.used + np.cumsum(sizes) - sizes
            self.ids[self.used : self.used + len(ids)] = ids
            self.used += len(ids)
            self.number.update(zip(part, range(n, n + len(part))))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and each text's bounds in them. Null reads as empty."""
        data, offsets = utf8(column)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(column) + 1, np.int64)
        if self.drops_blanks and b"<|" not in data.tobytes():  # a special token's text is matched as written
            data = _FOLD[data]
        starts = cuts(data, offsets) if self.cuts else np.unique(offsets[:-1][np.diff(offsets) > 0])
        limits = np.append(starts, len(data))
        distinct, at = distinct_runs(data, limits)
        if len(self.number) + len(distinct) > self.limit:
            self.forget()
        number = self.number
        self.learn([x for x in distinct if x not in number])
        piece = np.fromiter(map(number.__getitem__, distinct), np.int64, len(distinct))[at]
        sizes = self.lengths[piece].astype(np.int64)
        ends = np.cumsum(sizes)
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.starts[piece] - ends + sizes, sizes)]
        return ids, np.concatenate(([0], ends))[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=1)
def encoder(path: str, kept: int = KEPT_PIECES) -> Encoder:
    """The process's encoder for a file. It keeps what it has learned from one task to the next."""
    return Encoder(path, kept)
