"""Shards, URL verdicts and nearest neighbours, on made-up rows."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from odometer.llm.neighbours import nearest
from odometer.llm.sharding import shard
from odometer.llm.url_filter import WEB_RULES, judge_urls, score_urls


def test_shards_keep_the_limit_and_split_a_hot_key(spark):
    rows = spark.range(6000).select(F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("key"), F.lit(100).alias("size"), F.lit("x").alias("shard"))
    got = shard(rows.union(spark.sql("SELECT NULL, NULL, NULL")).union(spark.sql("SELECT -1, 90000, 'x'")), ["key"], F.col("size"), 20_000).collect()
    assert len(got) == 6002
    sizes, members = {}, {}
    for r in got:
        sizes[r.shard] = sizes.get(r.shard, 0) + (r.size or 0)
        members.setdefault(r.shard, []).append(r.key)
    assert all(n <= 20_000 or members[s] == [-1] for s, n in sizes.items())
    names = sorted(sizes)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))  # no shard lies inside another
    assert all(len({s for s, m in members.items() if k in m}) == 1 for k in (1, 2, 4, 5, None))
    assert {r.shard for r in shard(rows, ["key"], F.col("size"), 10**9).collect()} == {""}
    assert shard(rows.limit(0), ["key"], F.col("size"), 10).count() == 0


def test_urls_follow_the_longest_rule(spark):
    urls = {
        "http://A.Example.NET/en/1": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://a.example.net/de/1?q=/en/": ("a.example.net", "/de/1", "net/", "block"),
        "https://example.com/de/x#y": ("example.com", "/de/x", "example.com/de/", "block"),
        "https://notexample.com/de/": ("notexample.com", "/de/", None, None),
        "ftp://x.org/fr/": ("x.org", "/fr/", "org/fr/", "allow"),
        "http://b.net": ("b.net", "", None, None),
        "http://b.org?x=://c.net/": ("b.org", "", None, None),
        "no scheme.net/": ("", "", None, None),
        None: ("", "", None, None),
    }
    rows = [(i % 8, url, "old") for i, url in enumerate(urls)]
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string, host string"), WEB_RULES).collect()
    found = {(r.page_id, r.host, r.path, r.rule): r.verdict for r in got}
    assert len(got) == len(rows)
    for (page, url, _), (host, path, rule, verdict) in zip(rows, urls.values()):
        assert found[page, host, path, rule] in ([verdict] if verdict else ["allow", "block"])
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), WEB_RULES).count() == 0


def test_learned_verdicts_follow_similar_urls(spark):
    known = [(i, f"http://{'good' if i % 2 else 'spam'}{i}.{'org/fr/' if i % 2 else 'net/'}", None) for i in range(60)]
    got = judge_urls(spark.createDataFrame([*known, (100, "http://good77.info/", None), (101, "http://spam78.info/", None)], "page_id long, url string, rule string"), WEB_RULES)
    assert {r.page_id: r.verdict for r in got.where("page_id >= 100").collect()} == {100: "allow", 101: "block"}


def test_learned_verdicts_read_the_whole_url(spark):
    known = [(i, f"http://site{i // 2}.{'org/fr/?ref=home' if i % 2 else 'net/?buy=pills'}") for i in range(60)]
    open_urls = ["http://a.info/?ref=home", "http://a.info/?buy=pills", "a.info/?ref=home", "a.info/?buy=pills"]
    got = judge_urls(spark.createDataFrame([*known, *((100 + i, u) for i, u in enumerate(open_urls))], "page_id long, url string"), WEB_RULES)
    assert {r.page_id: r.verdict for r in got.where("page_id >= 100").collect()} == {100: "allow", 101: "block", 102: "allow", 103: "block"}


def plain_scores(urls: dict[str, str | None]) -> dict[str, float]:
    """The character models worked out letter by letter."""
    windows = {u: [("\x02" * 4 + u + "\x03")[i : i + 5] for i in range(len(u) + 1)] for u in urls}
    seen = {side: Counter(w[5 - n :] for u, label in urls.items() if label == side for w in windows[u] for n in range(1, 6)) for side in ("allow", "block")}
    after: dict = {side: {} for side in seen}
    for side, grams in seen.items():
        for gram, n in grams.items():
            after[side].setdefault(gram[:-1], []).append(n)

    def chance(side: str, window: str) -> float:
        p = 1 / 256
        for n in range(1, 6):
            follows = after[side].get(window[5 - n : -1], [])
            if len(window[5 - n : -1]) == n - 1 and follows:
                p = (seen[side][window[5 - n :]] + len(follows) * p) / (sum(follows) + len(follows))
        return p

    raw = {u: np.mean([np.log(chance("allow", w) / chance("block", w)) for w in own]) for u, own in windows.items()}
    middle = sum(np.mean([raw[u] for u, label in urls.items() if label == side]) for side in seen) / 2
    return {u: r - middle for u, r in raw.items()}


def test_url_scores_equal_the_plain_model(spark):
    long = "http://a.info/" + "data:" * 20_000
    urls = {f"http://{'gut' if i % 2 else 'böse'}{i}.test/{'x' * (i % 5)}": ("allow" if i % 2 else "block") for i in range(40)}
    urls |= {"http://gut77.test/": None, "": None, "é🎉": None, "http://böse/": None, long: None}
    rows = [(u, label) for u, label in urls.items()]
    got = {r.key: r.score for r in score_urls(spark.createDataFrame([*rows, rows[0]], "url string, label string").repartition(3)).collect()}
    keys = {r.url: r.key for r in spark.createDataFrame([(u,) for u in urls], "url string").select("url", F.xxhash64("url").alias("key")).collect()}
    want = plain_scores(urls)
    assert len(got) == len(urls) and all(abs(got[keys[u]] - want[u]) < 1e-9 for u in urls)


def test_neighbours_recall_and_ties(spark):
    draw = np.random.default_rng(6)
    vectors = draw.standard_normal((3000, 32))
    vectors[1500:1510] = vectors[0]
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(vectors)]
    odd = [(9000, None, ""), (9050, [0.0] * 32, ""), (9100, [float("nan")] * 32, ""), (9150, [None] + [1.0] * 31, ""), (None, [1.0] * 32, ""), (9200, [1.0, 2.0], ""), (0, rows[0][1], "x")]
    got = nearest(spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, score string"), F.col("vec_id") % 50 == 0, k=5).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for q in range(0, 3000, 50):
        own = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q)
        cosine = unit @ unit[q]
        cosine[q] = -2
        hits += len({v for _, v, _ in own} & set(np.argsort(-cosine, kind="stable")[:5].tolist()))
        assert [r for r, *_ in own] == [1, 2, 3, 4, 5] and np.allclose([s for *_, s in own], cosine[[v for _, v, _ in own]], atol=1e-12)
    assert hits >= 0.9 * 5 * 60
    assert [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == 0] == [1500, 1501, 1502, 1503, 1504]
    assert {r.query_id for r in got} == set(range(0, 3000, 50))
    assert re.fullmatch("struct<query_id:bigint,rank:int,vec_id:bigint,score:double>", nearest(spark.createDataFrame([], "vec_id long, embedding array<double>"), F.lit(True), 5).schema.simpleString())
