"""Importance resampling against a plain Python version, on made-up rows."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from odometer.llm import importance_resampling
from odometer.llm.importance_resampling import Features, resample
from tests.llm.brute import DOCUMENTS, documents, sentence


def features(text: str | None, how: Features) -> list[int]:
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return [crc32(" ".join(found[i : i + n]).encode()) % how.buckets for n in range(1, how.longest + 1) for i in range(len(found) - n + 1)]


def test_long_texts_are_read_in_pieces(monkeypatch):
    monkeypatch.setattr(importance_resampling, "PIECE", 50)
    text, how = f"{sentence(8, 900)} {'é' * 200}, {sentence(9, 70)}", Features(longest=4)
    found = list(how.of(text.encode()))
    assert len(found) > 50 and sum(n for n, _ in found) == 971
    assert Counter(b for _, some in found for b in some) == Counter(features(text, how))


@pytest.mark.parametrize("how", [Features(), Features(longest=3, buckets=97)])
def test_scores_and_ranks_equal_the_plain_version(spark, how):
    rows = documents()
    target = [(1, sentence(3, 200)), (2, None), (3, ""), (4, "Ünï W1 w1")]
    corpus, wanted = (Counter(b for r in some for b in features(r[1], how)) for some in (rows, target))
    n, s, t = how.buckets, sum(corpus.values()), sum(wanted.values())
    want = []
    for i, text, *_ in rows:
        own = features(text, how)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (s + n) / ((corpus[b] + 1) * (t + n)))) for b in own) // max(len(own), 1)
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        want.append([i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    fit = [w for w, r in zip(want, rows) if len(features(r[1], Features())) >= 20]
    fit.sort(key=lambda w: (-w[3], w[0] is None, w[0] or 0))
    for rank, row in enumerate(fit[: len(fit) * 30 // 100], 1):
        row[4] = rank
    df = spark.createDataFrame(rows, DOCUMENTS).withColumnRenamed("lang", "score")
    got = resample(df.repartition(3), spark.createDataFrame(target, "item_id long, text string"), percent=30, how=how).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, want), key=repr)


def test_empty_corpus_and_empty_target(spark):
    none, some = spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([(1, "a b", "", "")], DOCUMENTS)
    assert resample(none, some, percent=10).count() == 0
    assert [r.rank for r in resample(some, none, percent=100, least_words=1).collect()] == [1]
