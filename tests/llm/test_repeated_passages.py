"""Removal of repeated passages against a plain Python version, on made-up rows."""

from __future__ import annotations

import re

import numpy as np
import pytest

from odometer.llm import repeated_passages
from odometer.llm.repeated_passages import without_repeats
from tests.llm.brute import DOCUMENTS, documents, sentence


def plain(rows: list[tuple], least: int) -> dict:
    """(kept text, words, removed words) by id and text; of rows with an equal id there is one text only."""
    seen, out = set(), {}
    for i, text in sorted(set(rows), key=lambda r: (r[0] is None, r[0] or 0)):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = np.zeros(len(found), bool)
        for p in range(len(found) - least + 1):
            window = tuple(found[p : p + least])
            gone[p : p + least] |= window in seen
            seen.add(window)
        out[i, text] = (" ".join(w for w, g in zip(found, gone) if not g), len(found), int(gone.sum()))
    return out


def made_up() -> list[tuple]:
    """Passages shared by many texts, copies, words repeated over and over, and the odd rows of ``documents``."""
    shared = sentence(70, 55)
    inside = [(1000 + i, f"{sentence(i, 9 + i)}\n {shared} {sentence(i + 90, 3)}\x00\t") for i in range(60)]
    periodic = [(2000, "la " * 90), (2001, "do re mi " * 40), (2002, "x " + "la " * 20), (2003, sentence(1, 19)), (2004, sentence(1, 20)), (2005, sentence(1, 20))]
    return [*((r[0], r[1]) for r in documents()), *inside, *periodic]


@pytest.mark.parametrize("least,crowded", [(20, 32), (20, 1), (3, 1), (1, 32)])
def test_kept_words_equal_the_plain_version(spark, monkeypatch, least, crowded):
    monkeypatch.setattr(repeated_passages, "CROWDED", crowded)
    rows = made_up()
    df = spark.createDataFrame([(i, t, "x", 7) for i, t in rows], "doc_id long, text string, key string, repeats int")
    got = without_repeats(df.repartition(5), least).collect()
    want = plain(rows, least)
    texts = {i: t for i, t in rows}
    assert sorted(((r.doc_id, r.text, r.n_words, r.n_removed) for r in got), key=repr) == sorted(((i, *want[i, texts[i]]) for i, _ in rows), key=repr)


def test_no_rows_and_no_words(spark):
    assert without_repeats(spark.createDataFrame([], DOCUMENTS)).count() == 0
    got = without_repeats(spark.createDataFrame([(1, None, "", ""), (2, " ", "", "")], DOCUMENTS)).collect()
    assert sorted(map(tuple, got)) == [(1, "", 0, 0), (2, "", 0, 0)]
