"""Errors as of the measurement, ranges around predictions and rescued requests, against pandas over the same rows."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from odometer.columns import FEATURES
from odometer.operators.joins import as_of_join, kth_smallest
from odometer.plans import served
from tests import plain
from tests.conftest import ODD, SMALL

FOLDERS = pytest.mark.parametrize("folder", [SMALL, ODD], ids=["sf0.001", "odd"])


def versions(folder: str) -> pd.DataFrame:
    return plain.table(folder, "score_requests").drop_duplicates(["request_id", "requested_at"]).sort_values("requested_at")


@FOLDERS
def test_measurements_meet_the_version_of_their_time(spark, folder):
    train, _ = plain.sides(folder)
    held = versions(folder)
    held["prediction"] = plain.predict(held, plain.fit(train))
    measured = plain.table(folder, "mpg_measurements").dropna(subset=["measured_mpg"]).sort_values("measured_at")
    want = pd.merge_asof(measured, held[["request_id", "requested_at", "prediction"]], left_on="measured_at", right_on="requested_at", by="request_id").set_index("measurement_id").sort_index()
    got = served.measurement_errors_as_of(spark, folder)
    assert got.columns == ["measurement_id", "request_id", "measured_at", "requested_at", "measured_mpg", "prediction", "error"]
    got = got.toPandas().set_index("measurement_id").sort_index()
    assert got.index.equals(want.index) and len(got) > 50
    assert got.requested_at.isna().equals(want.requested_at.isna())
    assert (got.requested_at.dropna().astype("datetime64[us]") == want.requested_at.dropna().dt.tz_localize(None).astype("datetime64[us]")).all()
    assert np.allclose(got.prediction, want.prediction, equal_nan=True) and np.allclose(got.error, want.measured_mpg - want.prediction, equal_nan=True)


def test_as_of_join_over_days_and_odd_rows(spark):
    start, draw = datetime(2026, 1, 1), np.random.default_rng(2)
    # Made-up events: one key holds most of them, over forty days.
    times = lambda n: [start + timedelta(minutes=int(m)) for m in draw.integers(0, 40 * 1440, n)]
    left = [(i, int(i % 40 == 0), t) for i, t in enumerate(times(400))] + [(900, None, start), (901, 0, None), (902, 7, start)]
    right = [(int(i % 30 == 0), t, f"v{i}") for i, t in enumerate(times(60))] + [(None, start, "null"), (0, None, "null"), (7, start, "same time")]
    got = as_of_join(spark.createDataFrame(left, "id int, k int, at timestamp"), spark.createDataFrame(right, "k int, since timestamp, v string"), "k", "at", "since")
    assert got.columns == ["id", "k", "at", "since", "v"]
    found = {r.id: r.v for r in got.collect()}
    best = lambda k, t: max(((s, v) for key, s, v in right if k is not None and t and s and key == k and s <= t), default=(None, None))[1]
    assert found == {i: best(k, t) for i, k, t in left} and len(set(found.values())) > 30


@FOLDERS
def test_ranges_hold_nine_tenths_of_the_errors(spark, folder):
    train, test = plain.sides(folder)
    model = plain.fit(train)
    width = {}
    for cylinders, rows in test.assign(error=abs(test.MPG - plain.predict(test, model))).groupby("Cylinders"):
        k = math.ceil(9 * (len(rows) + 1) / 10)
        width[cylinders] = np.sort(rows.error)[k - 1] if k <= len(rows) else np.nan
    want = versions(folder).drop_duplicates("request_id", keep="last").dropna(subset=FEATURES).set_index("request_id").sort_index()
    want["half"] = want.Cylinders.map(width)
    got = served.prediction_intervals(spark, folder).toPandas().set_index("request_id").sort_index()
    assert got.index.equals(want.index) and list(got.columns) == ["prediction", "lower", "upper"]
    middle = plain.predict(want, model)
    assert np.allclose(got.prediction, middle) and np.allclose(got.lower, middle - want.half, equal_nan=True) and np.allclose(got.upper, middle + want.half, equal_nan=True)


def test_exact_value_at_a_rank_of_large_and_tied_groups(spark):
    rows = spark.range(60_000).select((F.col("id") % 3 == 0).cast("int").alias("g"), F.when(F.col("id") % 3 == 0, F.col("id") % 7).otherwise(F.xxhash64("id") % 1_000_003).cast("double").alias("x"))
    rows = rows.union(spark.createDataFrame([(5, 1.0), (6, None), (7, 2.0), (7, 1.0)], "g int, x double"))
    got = {r.g: (r.n, r.x) for r in kth_smallest(rows, "g", "x", 0.9, F.floor((F.col("n") * 9 + 18) / 10)).collect()}
    values = rows.toPandas()
    for g in (0, 1):
        x = np.sort(values[values.g == g].x)
        assert got[g] == (len(x), x[math.ceil(9 * (len(x) + 1) / 10) - 1])
    assert (got[5], got[6], got[7]) == ((1, None), (0, None), (2, None))


@FOLDERS
def test_gaps_are_filled_with_the_models_median(spark, folder):
    train, _ = plain.sides(folder)
    medians = {name: {c: np.sort(rows[c])[(len(rows) + 1) // 2 - 1] for c in FEATURES} for name, rows in plain.cleaned(folder).groupby("car_name")}
    want = {}
    for _, row in versions(folder).drop_duplicates("request_id", keep="last").iterrows():
        gaps = [c for c in FEATURES if pd.isna(row[c])]
        if gaps and row.car_name in medians:
            want[row.request_id] = (gaps, [medians[row.car_name][c] if c in gaps else row[c] for c in FEATURES])
    got = {r.request_id: r for r in served.complete_and_score_requests(spark, folder).collect()}
    assert set(got) == set(want) and want
    model = plain.fit(train)
    for key, (gaps, values) in want.items():
        assert got[key].filled == gaps and [got[key][c] for c in FEATURES] == values
        assert got[key].prediction == pytest.approx(np.dot(np.array(values, float), model[:-1]) + model[-1])
