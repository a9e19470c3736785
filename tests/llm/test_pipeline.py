"""Every stage of the corpus pipeline, and the whole of it, on made-up documents."""

from __future__ import annotations

import pytest

from corpus_pipeline import STAGES, good_quality, one_of_each, packed, run, without_benchmark
from tests.llm.brute import sentence

#: The documents' own columns and some that the stages might use for themselves.
SCHEMA = "doc_id long, text string, lang string, text_hash string, component_id int, score double, signature long"


def row(i: int | None, text: str | None) -> tuple:
    return i, text, "en", f"own {i}", 7, 0.25, None


GOOD = [row(i, f"{sentence(i, 80, 5000)}. And so on.") for i in range(60)]
BAD = [row(i, sentence(i, 80, 3).replace(" ", " $$# ")) for i in range(100, 160)]
ITEMS = [(1, sentence(900, 40, 5000)), (2, None), (3, "")]
COPIES = [row(200, GOOD[5][1]), row(201, GOOD[5][1].upper()), GOOD[5]]
LEAKS = [row(210, f"{sentence(307, 60, 5000)} {ITEMS[0][1]} {sentence(308, 60, 5000)}")]
ODD = [row(220, None), row(221, ""), row(None, sentence(309, 70, 5000)), row(222, f"{sentence(310, 30_000, 5000)}.")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("made-up"))
    spark.createDataFrame([*GOOD, *BAD, *COPIES, *LEAKS, *ODD], SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(r[0], int(r in GOOD), 0) for r in GOOD + BAD if r[0] % 2], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def kept(spark, stage, rows: list[tuple], folder: str) -> list[tuple]:
    docs = stage(spark, spark.createDataFrame(rows, SCHEMA).repartition(3), folder)
    assert docs.columns == [x.split()[0] for x in SCHEMA.split(", ")]
    return sorted(map(tuple, docs.collect()), key=repr)


def test_bad_quality_goes(spark, folder):
    assert kept(spark, good_quality, [*GOOD, *BAD], folder) == sorted(GOOD, key=repr)


def test_one_copy_stays(spark, folder):
    assert kept(spark, one_of_each, [*GOOD, *COPIES, *ODD], folder) == sorted([*GOOD, *ODD], key=repr)


def test_benchmark_passages_go(spark, folder):
    assert kept(spark, without_benchmark, [*GOOD, *LEAKS, *LEAKS, *ODD], folder) == sorted([*GOOD, *ODD], key=repr)


def test_every_document_is_packed(spark, folder):
    pieces = packed(spark, spark.createDataFrame([*GOOD, *ODD], SCHEMA), folder).collect()
    assert {r.doc_id for r in pieces} == {r[0] for r in GOOD + ODD}


@pytest.mark.parametrize("stage", [stage for _, stage in STAGES], ids=[name for name, _ in STAGES])
def test_stages_take_empty_tables(spark, folder, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), folder).count() == 0


def test_all_stages_together(spark, folder):
    left = {r.doc_id for r in run(spark, folder).collect()}
    assert {r[0] for r in GOOD} <= left | {5} and len(left & {5, 200, 201}) == 1
    assert not left & {r[0] for r in BAD + LEAKS}
