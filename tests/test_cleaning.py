"""Cleaning, profiling and CSV parsing on small rows built here, including odd ones."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from odometer.columns import CONTENT
from odometer.operators import cleaning, profiling
from odometer.operators.upsert import insert_new_rows, upsert_latest
from odometer.plans.prepare import raw_specs
from odometer.plans.specs import merge_after_cutoff
from odometer.sources.csv_files import read_csv
from tests.conftest import SMALL

NAN = float("nan")


@pytest.fixture()
def odd_rows(spark):
    rows = [(None, "a"), (None, "a"), (NAN, "a"), (NAN, "a"), (0.0, ""), (-0.0, ""), (float("inf"), "b")]
    return spark.createDataFrame(rows, "x double, g string")


def test_deduplication_treats_null_nan_and_signed_zero_as_equal(odd_rows):
    assert cleaning.drop_duplicates(odd_rows).count() == 4


def test_drop_nulls_keeps_empty_strings_and_infinity(odd_rows):
    kept = cleaning.drop_nulls(odd_rows).collect()
    assert sorted(r.x for r in kept) == [0.0, 0.0, float("inf")]


def test_cleaning_report_counts_in_one_pass(odd_rows):
    row = cleaning.cleaning_report(odd_rows, ["x", "g"]).first()
    assert (row.raw_rows, row.distinct_rows, row.complete_rows) == (7, 4, 2)


@pytest.mark.parametrize("grouped", [cleaning.counted_rows, cleaning.drop_duplicates])
def test_a_task_groups_no_more_rows_when_the_table_grows(spark, grouped):
    rows = grouped(spark.range(6_000_000), ["id"])
    held = rows.groupBy(F.spark_partition_id().alias("task")).count().agg(F.sum("count"), F.max("count")).first()
    assert held[0] == 6_000_000
    assert held[1] < 450_000


def test_clean_is_idempotent(spark, odd_rows):
    once = cleaning.clean(odd_rows, ["x", "g"])
    twice = cleaning.clean(once, ["x", "g"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_rename_refuses_missing_and_taken_names(odd_rows):
    assert cleaning.rename_column(odd_rows, "x", "y").columns == ["y", "g"]
    with pytest.raises(ValueError):
        cleaning.rename_column(odd_rows, "missing", "y")
    with pytest.raises(ValueError):
        cleaning.rename_column(odd_rows, "x", "g")


def test_sort_by_count_breaks_ties_with_null_first(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("c",), ("c",)], "Origin string")
    ranked = profiling.sort_by_count(profiling.group_count(df, "Origin"), "Origin").collect()
    assert [(r.rank, r.Origin, r["count"]) for r in ranked] == [(1, None, 1), (2, "a", 1), (3, "b", 1), (4, "c", 2)]


def test_top_counts_share_counts_null_rows(spark):
    df = spark.createDataFrame([("x",), ("x",), ("y",), (None,)], "car_name string")
    top = profiling.top_counts(df, "car_name", 1).collect()
    assert [(r.rank, r.car_name, r.n_rows, r.share) for r in top] == [(1, "x", 2, 0.5)]


def test_approx_distinct_is_exact_for_small_groups(spark):
    rows = [("A", f"name {i % 57}") for i in range(500)] + [("B", "only")]
    df = spark.createDataFrame(rows, "Origin string, car_name string")
    got = {r.Origin: r.n_distinct for r in profiling.approx_distinct(df, "Origin", "car_name").collect()}
    assert got == {"A": 57, "B": 1}


def lines_frame(spark, files):
    rows = [Row(file_name=name, line_no=i + 1, line=text) for name, lines in files.items() for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_upsert_keeps_the_newest_version_and_is_idempotent(spark, scratch):
    table = f"{scratch}/t"
    schema = "k bigint, t long, v double"
    upsert_latest(spark.createDataFrame([(1, 5, 1.0), (2, 5, 2.0), (2, 6, 2.5)], schema), table, "k", "t", ["v"], rows_per_bucket=2)
    # An older version of key 1 arrives late, and a newer one of key 2 without a value.
    upsert_latest(spark.createDataFrame([(1, 4, 9.0), (2, 7, None), (3, 1, 3.0)], schema), table, "k", "t", ["v"], rows_per_bucket=2)
    state = {r.k: (r.t, r.v) for r in spark.read.parquet(table).collect()}
    assert state == {1: (5, 1.0), 2: (7, None), 3: (1, 3.0)}
    upsert_latest(spark.createDataFrame([(1, 4, 9.0), (2, 7, None), (3, 1, 3.0)], schema), table, "k", "t", ["v"], rows_per_bucket=2)
    again = {r.k: (r.t, r.v) for r in spark.read.parquet(table).collect()}
    assert again == state and spark.read.parquet(table).count() == 3


def test_incremental_merge_equals_full_cleaning_for_any_cutoff(spark, scratch):
    raw = raw_specs(spark, SMALL)
    full = sorted(map(tuple, cleaning.clean(raw, CONTENT).collect()), key=repr)
    for i, cutoff in enumerate([datetime(2026, 2, 1, tzinfo=timezone.utc), datetime(2026, 6, 1, tzinfo=timezone.utc)]):
        table = f"{scratch}/t{i}"
        merged = merge_after_cutoff(raw, table, cutoff)
        assert sorted(map(tuple, merged.collect()), key=repr) == full
        later = cleaning.clean(raw.filter(raw.loaded_at >= cutoff), CONTENT)
        insert_new_rows(later, table, CONTENT)
        assert spark.read.parquet(table).count() == len(full)


def test_csv_files_read_with_inference_and_schema(spark, scratch):
    # A made-up upload with CRLF endings, a gap, a short row and an extra field.
    with open(f"{scratch}/upload.csv", "w", newline="") as handle:
        handle.write("a b,n,g\r\n1,1,x\r\n2.5,,\r\n3,3\r\n4,4,y,extra")
    inferred = read_csv(spark, f"{scratch}/upload.csv")
    assert [(f.name, f.dataType.simpleString()) for f in inferred.schema.fields] == [
        ("a b", "double"),
        ("n", "int"),
        ("g", "string"),
    ]
    assert sorted(map(tuple, inferred.collect()), key=repr) == sorted(
        [(1.0, 1, "x"), (2.5, None, None), (3.0, 3, None), (4.0, 4, "y")], key=repr
    )


def test_merge_treats_signed_zeros_as_one_row(spark, scratch):
    table = f"{scratch}/zeros"
    first = spark.createDataFrame([(0.0, "a")], "x double, g string")
    insert_new_rows(first, table, ["x", "g"])
    insert_new_rows(spark.createDataFrame([(-0.0, "a")], "x double, g string"), table, ["x", "g"])
    assert spark.read.parquet(table).count() == 1
