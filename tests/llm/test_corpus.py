"""Near copies, decontamination, likelihood and quality against plain Python versions, on made-up rows."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import one_of_each
from odometer.llm import additive_model, jaccard_join
from odometer.llm.components import components
from odometer.llm.decontamination import find_items
from odometer.llm.elias_fano import EliasFano, Trie
from odometer.llm.jaccard_join import Similarity, similar_groups
from odometer.llm.language_model import PRIOR, WEIGHT, score_texts
from odometer.llm.quality import fit_quality, with_quality
from odometer.workspace import shared_root
from tests.llm.brute import DOCUMENTS, documents, sentence, shingles, words


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80)])
def test_groups_equal_all_pairs(spark, width, percent):
    rows = [r for r in documents() if r[0] is not None][:-1]
    sets, group = {r[0]: shingles(r[1], width) for r in rows}, {r[0]: r[0] for r in rows}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {k: new if v == old else v for k, v in group.items()}
    got = similar_groups(spark.createDataFrame(rows, DOCUMENTS), Similarity(width, percent)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), group[i]) for i in sets}
    assert len(set(group.values())) < len(group) - 5


def test_groups_of_empty_and_repeated_rows(spark):
    how = Similarity(4, 85)
    assert similar_groups(spark.createDataFrame([], DOCUMENTS), how).count() == 0
    got = similar_groups(spark.createDataFrame([(1, "a b", "", ""), (1, "a b", "", ""), (None, None, None, None)], DOCUMENTS), how).collect()
    assert sorted(map(tuple, got), key=repr) == [(1, 1, 1), (1, 1, 1), (None, 0, None)]


def test_one_row_of_each_group_stays(spark):
    a, b, c = (sentence(s, 60, 5000) for s in (1, 2, 3))
    rows = [(1, a, "en", ""), (1, a, "en", ""), (4, a, "en", ""), (None, b, "en", ""), (None, b, "en", ""), (1, c, "en", ""), (None, None, "en", ""), (None, None, "en", "")]
    got = one_of_each(spark, spark.createDataFrame(rows, DOCUMENTS), "").collect()
    assert sorted(map(tuple, got), key=repr) == sorted([rows[0], rows[3], rows[5], rows[6], rows[7]], key=repr)


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (103, 101), (7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100, 103: 100}


def test_items_are_found_inside_long_documents(spark):
    items = [(i, sentence(1000 + i, 8 + 5 * i)) for i in range(12)] + [(20, None), (21, ""), (22, "tiny item"), (0, sentence(1000, 8))]
    hidden = [(500 + i, f"{sentence(i, 700)} {items[i][1].upper()}\n{sentence(i + 50, 900)}", "en", "") for i in range(12)]
    part = (600, " ".join(items[11][1].split()[:20]) + " " + sentence(3, 90), "en", "")
    rows = [*documents(), *hidden, part]
    sets = {i: shingles(t, 5) for i, t in items}
    want = {(d, i) for d, t, *_ in rows for i, s in sets.items() if s and len(s & shingles(t, 5)) >= 0.8 * len(s)}
    got = find_items(spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == want and len(want) == 12
    assert find_items(spark.createDataFrame([], DOCUMENTS), spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert find_items(spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_a_phrase_in_common_makes_no_pairs(spark):
    phrase = "all of these share one phrase"
    items = spark.createDataFrame([(i, f"{sentence(i, 15, 9000)} {phrase} {sentence(i + 500, 15, 9000)}") for i in range(200)], "item_id long, text string")
    docs = spark.createDataFrame([(i, f"{sentence(i + 1000, 90, 9000)} {phrase} {sentence(i + 2000, 90, 9000)}", "", "") for i in range(300)], DOCUMENTS)
    assert find_items(docs, items).count() == 0
    written = max(Path(shared_root(spark).removeprefix("file:")).glob("odometer/benchmark-windows-*"), key=lambda p: p.stat().st_mtime)
    assert spark.read.parquet(str(written)).isEmpty()


def test_likelihood_equals_the_formula(spark):
    rows = documents()
    held = lambda i: i is not None and i % 5 == 2
    tokens = [[*words(t), None] for _, t, *_ in rows]
    single = Counter(w for r, t in zip(rows, tokens) if not held(r[0]) for w in t)
    pairs = Counter(p for r, t in zip(rows, tokens) if not held(r[0]) for p in zip([0, *t], t))
    triples = Counter(p for r, t in zip(rows, tokens) if not held(r[0]) for p in zip([0, 0, *t], [0, *t], t))
    total, kinds = sum(single.values()), len(single)
    chance = lambda w: (single[w] + 1) / (total + kinds + 1)
    before = lambda v: single[None] if v == 0 else single[v]
    both = lambda u, v: single[None] if v == 0 else pairs[u, v]
    want = []
    for r, t in zip(rows, tokens):
        base = sum(math.log10(chance(w)) for w in t)
        score = sum(math.log10((pairs[v, w] + WEIGHT * triples[u, v, w] + PRIOR * chance(w)) / (before(v) + WEIGHT * both(u, v) + PRIOR)) for u, v, w in zip([0, 0, *t], [0, *t], t))
        want.append((r[0], held(r[0]), len(t), sum(single[w] > 0 for w in t), total, base, score))
    got = score_texts(spark.createDataFrame(rows, DOCUMENTS).repartition(3), F.col("doc_id") % 5 == 2).collect()
    for a, b in zip(sorted(map(tuple, got), key=repr), sorted(want, key=repr), strict=True):
        assert a[:5] == b[:5] and a[5] == pytest.approx(b[5]) and a[6] == pytest.approx(b[6], rel=1e-3)
    assert score_texts(spark.createDataFrame([], DOCUMENTS), F.lit(False)).count() == 0


def test_elias_fano_finds_what_it_holds():
    draw = np.random.default_rng(4)
    for n, most in ((1, 5), (70_000, 2**63), (200_000, 2**20)):
        values = np.unique(draw.integers(0, most, n).astype(np.uint64))
        wanted = np.concatenate((values[::3], draw.integers(0, most, 500).astype(np.uint64)))
        at = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
        assert (EliasFano(values).find(wanted) == np.where(values[at] == wanted, at, -1)).all()


def test_trie_counts_words_pairs_and_triples():
    draw = np.random.default_rng(5).integers(0, 60, (90_000, 3))
    rows = draw[np.lexsort(draw.T[::-1])]
    words, before, earlier = rows[:, 0].astype(np.uint64) << np.uint64(50), rows[:, 1].astype(np.uint32), rows[:, 2].astype(np.uint32)
    trie = Trie(words, before, earlier, np.ones(len(rows), np.int64))
    wanted = np.random.default_rng(6).integers(0, 64, (3_000, 3))
    at = [trie.words.find(wanted[:, 0].astype(np.uint64) << np.uint64(50))]
    at.append(trie.pairs.find(at[0], wanted[:, 1]))
    at.append(trie.triples.find(at[1], wanted[:, 2]))
    for level, found in enumerate(at):
        counts = Counter(tuple(r) for r in rows[:, : level + 1].tolist())
        assert trie.count(level, found).tolist() == [counts[tuple(r)] for r in wanted[:, : level + 1].tolist()]


def test_quality_is_learned_from_labels(spark):
    good = [(i, sentence(i, 80, 5000).replace(" w1", ". W1"), "en", "") for i in range(200)]
    bad = [(i, sentence(i, 80, 3).replace(" ", " $$# "), "en", "") for i in range(200, 400)]
    docs = spark.createDataFrame([*good, *bad, (900, None, "", ""), (901, "", "", ""), (None, "x", "", "")], DOCUMENTS)
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(400) if i % 2] + [(None, 1), (3, None), (5000, 1)], "doc_id long, quality int")
    scored = with_quality(docs.withColumn("score", F.lit("old")), fit_quality(docs, labels)).collect()
    assert len(scored) == 403 and all(0 <= r.score <= 1 for r in scored)
    assert all((r.score >= 0.5) == (r.doc_id < 200) for r in scored if r.doc_id is not None and r.doc_id < 400)
    assert fit_quality(docs, labels.limit(0)).predict(np.zeros((1, 11)))[0] == 0.5


def test_additive_model_learns_an_interaction():
    x = np.random.default_rng(1).random((4000, 3))
    y = ((x[:, 0] > 0.5) != (x[:, 1] > 0.5)).astype(float)
    model = additive_model.fit(x[:3000], y[:3000])
    assert ((model.predict(x[3000:]) >= 0.5) == y[3000:]).mean() > 0.9


def test_a_large_group_of_near_copies_needs_few_links(spark, monkeypatch):
    # Made-up texts: copies with one word of their own each. The first comparison is made to find nothing.
    base = [f"word{w}" for w in range(175)]
    rows = [(i, " ".join([*base[: i % 170], f"own{i}", *base[i % 170 + 1 :]])) for i in range(250)]
    counted, find, group = [], jaccard_join.linked, jaccard_join.components
    monkeypatch.setattr(jaccard_join, "linked", lambda *args: find(*args) if counted else find(*args).limit(0))
    monkeypatch.setattr(jaccard_join, "components", lambda links: counted.append(links.count()) or group(links))
    groups = similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), Similarity(width=4, percent=85))
    assert {r.component_id for r in groups.collect()} == {0}
    assert 0 < max(counted) <= 30 * len(rows)  # comparing all pairs finds about 31,000
