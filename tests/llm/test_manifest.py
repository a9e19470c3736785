"""The Merkle manifest against a plain Python version, on made-up rows."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from odometer.llm.manifest import fold, leaf_hash, manifest
from tests.llm.brute import DOCUMENTS, documents

COLUMNS = ["doc_id", "text", "lang"]


def digest(parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3])


def root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0]


@pytest.mark.parametrize("height", [1, 2, 4])
def test_roots_and_proofs_equal_the_plain_version(spark, height):
    rows = [(i, text, lang, "") for k, (i, text, *_) in enumerate(documents()) for lang in [("en", "en", "é", None, "z", f"few{k % 9}")[k % 6]]]
    parts: dict = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        parts.setdefault(r[2], []).append(leaf(r))
    subroots = {part: root(leaves) for part, leaves in parts.items()}
    top = root([subroots[p] for p in sorted(subroots, key=lambda p: (p is not None, (p or "").encode()))])

    df = spark.createDataFrame(rows, DOCUMENTS).withColumnRenamed("text_hash", "digest")
    hashed = leaf_hash([F.col(c) for c in COLUMNS])
    shown = F.when(F.col("doc_id") == 3, F.lit("0" * 64)).otherwise(hashed)
    got = manifest(df.repartition(3), hashed, group="lang", id_column="doc_id", presented=shown, height=height).collect()
    assert sorted(((r.doc_id, r.leaf, r.subroot) for r in got), key=repr) == sorted(((r[0], leaf(r), subroots[r[2]]) for r in rows), key=repr)
    assert all(r.root == top and fold(r.leaf, r.proof) == top for r in got)
    assert all(r.verified == (r.doc_id != 3) == (r.folded_root == top) for r in got)


def test_one_row_and_no_rows(spark):
    one = spark.createDataFrame([(5, None, None, None)], DOCUMENTS)
    hashed = leaf_hash([F.col(c) for c in COLUMNS])
    (row,) = manifest(one, hashed, "lang", "doc_id").collect()
    assert row.root == row.subroot == row.leaf == leaf((5, None, None)) and not "".join(row.proof) and row.verified
    assert manifest(one.limit(0), hashed, "lang", "doc_id").count() == 0
