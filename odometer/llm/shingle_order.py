"""A global order of shingles from rare to frequent, and each set's first shingles in it.

Two similar sets always share one of their first shingles in any order that is the same
for all sets, if each lists as many as it can lack in a partner and one more. In this
order half of all shingles, chosen by their hash, come first, from rare to frequent; the
rest follow by hash. So counting that half is enough, and only sets that are short of it
send others.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odometer.llm.texts import Words

#: A shingle belongs to the counted half if this bit of its hash is 0.
LATE = 1


def room(sizes, percent: int):
    """How many shingles a set of this size can lack in a similar one, and one more."""
    return sizes - (sizes * percent + 99) // 100 + 1


def first_shingles(found: Words, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that each set sends, and the number of its set: those of the counted half, filled up by hash to its room.

    ``found`` holds each text's distinct shingles in ascending order.
    """
    sizes = np.diff(found.bounds)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    early = found.hashes & np.uint64(LATE) == 0
    missing = np.maximum(room(sizes, percent) - np.bincount(owner[early], minlength=len(sizes)), 0)
    late = np.cumsum(~early)  # place among the text's other shingles
    before = np.concatenate(([0], late))[found.bounds[:-1]]
    sent = early | (late - before[owner] <= missing[owner])
    return found.hashes[sent], owner[sent]


def is_late(gram: Column) -> Column:
    return gram.bitwiseAND(LATE) != 0


def listed(shared: Column, n_shingles: Column, n_early: Column, percent: int) -> Column:
    """A set's first shingles that others have too, from ``shared``, an array of structs of hash and n.

    Shingles of no other set come first in the order and take up room, but are not listed.
    """
    space = n_shingles - F.floor((n_shingles * percent + 99) / 100) + 1
    alone = F.greatest(n_early, space) - F.size(shared)
    ordered = F.array_sort(F.transform(shared, lambda s: F.struct(is_late(s["hash"]).alias("late"), F.when(is_late(s["hash"]), 0).otherwise(s["n"]).alias("n"), s["hash"].alias("hash"))))
    return F.transform(F.slice(ordered, 1, F.greatest(space - alone, F.lit(0)).cast("int")), lambda s: s["hash"])
