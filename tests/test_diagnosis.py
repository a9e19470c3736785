"""Error slices, column dependencies and misspelt names against plain searches over the same rows."""

from __future__ import annotations

from itertools import combinations

import pandas as pd
import pytest
from pyspark.sql import functions as F
from odometer.operators.spelling import likely_misspellings
from tests import plain
from tests.conftest import ODD, SMALL

FOLDERS = pytest.mark.parametrize("folder", [SMALL, ODD], ids=["sf0.001", "odd"])


def plain_rules(rows: pd.DataFrame, columns: list[str]) -> set[tuple]:
    found: set[tuple] = set()
    for size in range(1, len(columns)):
        for own in combinations(columns, size):
            groups = rows.groupby(list(own))
            if 2 * groups.ngroups > len(rows):
                continue
            for other in columns:
                if other not in own and not any(d == other and set(o) < set(own) for o, d, _ in found):
                    breaking = len(rows) - rows.groupby([*own, other]).size().groupby(list(own)).max().sum()
                    if breaking * 100 <= len(rows):
                        found.add((own, other, breaking))
    return found


def slip(a: str, b: str) -> bool:
    """Whether one insertion, deletion, replacement or swap of neighbours that concerns no digit turns a into b."""
    words = lambda chars: not any(c.isdigit() for c in chars)
    if len(a) > len(b):
        a, b = b, a
    if len(b) == len(a) + 1:
        return any(b[:i] + b[i + 1 :] == a and words(b[i]) for i in range(len(b)))
    apart = [i for i in range(len(a)) if len(a) == len(b) and a[i] != b[i]]
    swap = len(apart) == 2 and apart[1] == apart[0] + 1 and a[apart[0]] == b[apart[1]] and a[apart[1]] == b[apart[0]]
    return (len(apart) == 1 or swap) and words([s[i] for s in (a, b) for i in apart])


def plain_spellings(counts: dict[str, int]) -> set[tuple]:
    likely = {a: [b for b, n in counts.items() if n >= 10 * m and slip(a, b)] for a, m in counts.items()}
    best = {a: min(found, key=lambda b: (-counts[b], b)) for a, found in likely.items() if found}
    return {(a, counts[a], b, counts[b]) for a, b in best.items()}


def test_slips_of_every_kind(spark):
    # Made-up names: one letter more, less, other or swapped, digits, accents, repeats, ties and an empty name.
    frequent = {"corolla 1600": 90, "corolle 1600": 90, "citroën": 50, "aab": 40, "ab": 400, "x": 30, "golf 12": 60}
    rare = ["corola 1600", "corollla 1600", "coroll 1600", "corlola 1600", "corolla 1500", "corolla 160", "citroen", "citreön", "aba", "ba", "b", "", "y", "golf 21", "golf12", "golf 1a", "corollb 1600"]
    counts = frequent | dict.fromkeys(rare, 3)
    names = spark.createDataFrame(list(counts.items()), "name string, n_rows long")
    got = set(map(tuple, likely_misspellings(names).collect()))
    assert got == plain_spellings(counts) and len(got) > 8
    assert likely_misspellings(names.where(F.lit(False))).count() == 0
