"""Streaming jobs: micro-batches of one file, a stop and a restart from the checkpoint, compared with batch results."""

from __future__ import annotations

import glob
import os
import time
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from odometer.columns import CONTENT
from odometer.operators import cleaning
from odometer.plans import prepare as prep, requests, specs, streams
from odometer.plans.requests import predictions_of, upsert_predictions
from odometer.streaming.cleaning import cleaning_report_history, read_cleaning_report, run_clean_ingest, run_cleaning_report
from odometer.streaming.common import StreamSource
from odometer.streaming.daily_counts import final_daily_counts, run_daily_counts
from odometer.streaming.scoring import run_score_requests
from tests.conftest import SMALL

NAN = float("nan")
SPEC_SCHEMA = (
    "MPG double, Cylinders int, Engine_Disp double, Horsepower int, Weight int, Accelerate double, Year int, "
    "Origin string, car_name string, source_file string, loaded_at timestamp"
)
T0 = datetime(2026, 3, 1, 8, 0, 0)


def spec(mpg, origin, name, day, file="f.csv", weight=2500, accel=15.0):
    return (mpg, 4, 120.0, 90, weight, accel, 78, origin, name, file, T0 + timedelta(days=day))


# Made-up delivery files: repeats within and across files, a reload, a late backfill, nulls and NaN.
FILES = [
    [spec(30.1, "American", "a", 0), spec(30.1, "American", "a", 0), spec(25.0, "Japanese", "b", 0)],
    [spec(30.1, "American", "a", 2, "g.csv"), spec(None, "European", "c", 2, "g.csv"), spec(22.0, "american", "d", 2, "g.csv")],
    [spec(25.0, "Japanese", "b", 20, "h.csv"), spec(28.0, None, "e", 20, "h.csv"), spec(27.0, "European", "f", 20, "h.csv", accel=NAN)],
    [spec(26.0, "European", "late", 9, "old.csv"), spec(-0.0 + 0.0, "European", "z", 9, "old.csv"), spec(31.5, "Japanese", "b", 21, "i.csv")],
]


def land(spark, landing, files):
    for i, rows in files:
        spark.createDataFrame(rows, SPEC_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{landing}/part-{i:03d}")


def landed_source(spark, landing):
    return StreamSource(f"{landing}/*", spark.createDataFrame([], SPEC_SCHEMA).schema, "*.parquet", max_files_per_trigger=1)


def all_rows(spark):
    return spark.createDataFrame([r for rows in FILES for r in rows], SPEC_SCHEMA)


def rows_set(df, columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_clean_ingest_survives_a_restart(spark, scratch):
    landing, sink, checkpoint = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/checkpoint"
    land(spark, landing, list(enumerate(FILES))[:2])
    run_clean_ingest(spark, landed_source(spark, landing), sink, checkpoint)
    land(spark, landing, list(enumerate(FILES))[2:])
    run_clean_ingest(spark, landed_source(spark, landing), sink, checkpoint)
    got = spark.read.parquet(sink)
    assert got.count() == got.distinct().count()
    assert rows_set(got, CONTENT) == rows_set(cleaning.clean(all_rows(spark), CONTENT), CONTENT)


def test_files_with_an_old_date_are_read(spark, scratch):
    landing, sink, checkpoint = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/checkpoint"
    land(spark, landing, [(0, FILES[0])])
    run_clean_ingest(spark, landed_source(spark, landing), sink, checkpoint)
    land(spark, landing, [(1, FILES[1]), (3, FILES[3])])
    old = time.time() - 10 * 86400
    for file in glob.glob(f"{landing}/part-00[13]/*"):
        os.utime(file, (old, old))
    run_clean_ingest(spark, landed_source(spark, landing), sink, checkpoint)
    want = spark.createDataFrame([r for i in (0, 1, 3) for r in FILES[i]], SPEC_SCHEMA)
    assert rows_set(spark.read.parquet(sink), CONTENT) == rows_set(cleaning.clean(want, CONTENT), CONTENT)


def test_cleaning_report_counts_grow_to_the_batch_values(spark, scratch):
    landing, table, checkpoint = f"{scratch}/landing", f"{scratch}/counts", f"{scratch}/checkpoint"
    land(spark, landing, list(enumerate(FILES))[:1])
    run_cleaning_report(spark, landed_source(spark, landing), table, checkpoint)
    first = read_cleaning_report(spark, table).first()
    land(spark, landing, list(enumerate(FILES))[1:])
    run_cleaning_report(spark, landed_source(spark, landing), table, checkpoint)
    final = read_cleaning_report(spark, table).first()
    want = cleaning.cleaning_report(all_rows(spark), CONTENT).first()
    assert tuple(final) == tuple(want)
    assert all(a <= b for a, b in zip(first, final))
    history = [tuple(r)[1:] for r in cleaning_report_history(spark, table).orderBy("batch_id").collect()]
    assert len(history) >= 2 and all(all(a <= b for a, b in zip(x, y)) for x, y in zip(history, history[1:]))


def test_daily_counts_emit_every_day_once(spark, scratch):
    landing, sink, checkpoint = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/checkpoint"
    land(spark, landing, list(enumerate(FILES))[:3])
    run_daily_counts(spark, landed_source(spark, landing), sink, checkpoint)
    land(spark, landing, list(enumerate(FILES))[3:])
    run_daily_counts(spark, landed_source(spark, landing), sink, checkpoint)
    got = final_daily_counts(spark, sink, checkpoint)
    want = (
        all_rows(spark)
        .groupBy(F.to_date("loaded_at").alias("day"), "Origin")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    assert rows_set(got, ["day", "Origin", "n_rows"]) == rows_set(want, ["day", "Origin", "n_rows"])


REQUEST_SCHEMA = (
    "request_id bigint, car_name string, Cylinders int, Engine_Disp double, Horsepower int, Weight int, "
    "Accelerate double, Year int, Origin string, requested_at timestamp"
)


def request(rid, hours, weight=2500, accel=15.0, origin="American"):
    return (rid, "x", 4, 120.0, 90, weight, accel, 78, origin, T0 + timedelta(hours=hours))


# Made-up requests: resent versions, a late older version, an incomplete newest version, copies.
REQUEST_FILES = [
    [request(1, 0), request(2, 0), request(3, 0, origin="Korean")],
    [request(1, 5, weight=2600), request(2, 6, accel=NAN), request(3, 0, origin="Korean")],
    [request(1, 2, weight=9999), request(4, 1, weight=None), request(4, 3)],
]


def test_streaming_scores_equal_the_batch_upsert(spark, scratch):
    fitted = prep.prepare(spark, SMALL, "test-stream-model", save=True)
    landing = f"{scratch}/landing"
    for i, rows in enumerate(REQUEST_FILES):
        spark.createDataFrame(rows, REQUEST_SCHEMA).coalesce(1).write.parquet(f"{landing}/part-{i:03d}")
    source = StreamSource(f"{landing}/*", spark.createDataFrame([], REQUEST_SCHEMA).schema, "*.parquet", 1)
    table, checkpoint = f"{scratch}/stream-table", f"{scratch}/checkpoint"
    run_score_requests(spark, source, fitted.model_path, table, f"{scratch}/q1", checkpoint, rows_per_bucket=2)
    streamed = predictions_of(spark.read.parquet(table))
    everything = spark.createDataFrame([r for rows in REQUEST_FILES for r in rows], REQUEST_SCHEMA)
    batch_table = f"{scratch}/batch-table"
    upsert_predictions(fitted.model, everything, batch_table, f"{scratch}/q2", rows_per_bucket=2)
    batch = predictions_of(spark.read.parquet(batch_table))
    got = {r.request_id: (r.requested_at, r.prediction) for r in streamed.collect()}
    assert got == {r.request_id: (r.requested_at, r.prediction) for r in batch.collect()}
    assert sorted(got) == [1, 3, 4]
    assert got[1][0] == T0 + timedelta(hours=5)
    assert spark.read.parquet(f"{scratch}/q1").select("request_id").distinct().count() == 2


def test_a_micro_batch_is_scored_without_a_cached_copy(spark, scratch, monkeypatch):
    fitted = prep.prepare(spark, SMALL, "test-uncached-model", save=True)
    spark.createDataFrame(REQUEST_FILES[2], REQUEST_SCHEMA).write.parquet(f"{scratch}/landing/part-000")
    source = StreamSource(f"{scratch}/landing/*", spark.createDataFrame([], REQUEST_SCHEMA).schema)
    frame, copies = type(fitted.split), []
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda df, *level: copies.append(df.columns) or persist(df, *level))
    run_score_requests(spark, source, fitted.model_path, f"{scratch}/table", f"{scratch}/quarantine", f"{scratch}/checkpoint")
    assert copies == []
    assert sorted(r.request_id for r in predictions_of(spark.read.parquet(f"{scratch}/table")).collect()) == [1, 4]


def test_every_incomplete_version_is_quarantined_once_with_all_its_columns(spark, scratch):
    fitted = prep.prepare(spark, SMALL, "test-quarantine-model").model
    # Made-up requests: copies, an incomplete version before a complete one, and no Origin or no time.
    untimed = (*request(4, 0, weight=None)[:-1], None)
    rows = [request(1, 0, accel=NAN), request(1, 0, accel=NAN), request(1, 2), request(2, 1, origin=None), request(3, 0), request(3, 4, weight=None, origin=None), untimed, untimed]
    table, quarantine = f"{scratch}/table", f"{scratch}/quarantine"
    for _ in range(2):
        upsert_predictions(fitted, spark.createDataFrame(rows, REQUEST_SCHEMA), table, quarantine, quarantine_all=True)
        got = spark.read.parquet(quarantine)
        timed = rows_set(got.filter("requested_at is not null"), spark.createDataFrame([], REQUEST_SCHEMA).columns)
        assert repr(timed) == repr([rows[0], rows[5]])  # as text, in which NaN equals NaN
        assert sorted(r.request_id for r in predictions_of(spark.read.parquet(table)).collect()) == [1, 2]
    assert got.filter("requested_at is null").distinct().count() == 1


@pytest.mark.parametrize(
    "streamed,batch",
    [
        (streams.streaming_clean_ingest, specs.clean_spec_records),
        (streams.streaming_cleaning_report, specs.cleaning_report),
        (streams.streaming_origin_daily_counts, specs.streaming_origin_daily_counts_batch),
        (streams.streaming_score_requests, requests.score_requests_upsert),
        (streams.streaming_score_quarantine, requests.incomplete_versions),
    ],
    ids=["clean_ingest", "cleaning_report", "origin_daily_counts", "score_requests", "score_quarantine"],
)
def test_streamed_tables_equal_the_batch_jobs(spark, streamed, batch):
    columns = batch(spark, SMALL).columns
    assert rows_set(streamed(spark, SMALL), columns) == rows_set(batch(spark, SMALL), columns)


@pytest.mark.parametrize(
    "streamed,batch",
    [
        (streams.streaming_clean_ingest, specs.clean_spec_records),
        (streams.streaming_cleaning_report, specs.cleaning_report),
        (streams.streaming_origin_daily_counts, specs.streaming_origin_daily_counts_batch),
        (streams.streaming_score_quarantine, requests.incomplete_versions),
        (streams.streaming_score_requests, requests.score_requests_upsert),
    ],
)
def test_a_table_of_several_files_is_streamed_whole(spark, scratch, streamed, batch):
    for name in ("spec_records", "score_requests"):
        spark.read.parquet(f"{SMALL}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    columns = batch(spark, SMALL).columns
    assert rows_set(streamed(spark, scratch), columns) == rows_set(batch(spark, scratch), columns)
