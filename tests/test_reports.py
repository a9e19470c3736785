"""Reports on the split, the fit and its errors, against values worked out with NumPy and pandas."""

from __future__ import annotations

import math
import tempfile

import numpy as np
import pytest

from odometer.columns import FEATURES, LABEL
from odometer.plans import prepare as prep, requests, specs, training
from tests.conftest import SMALL
from tests.test_model import closed_form

CONSTANT = FEATURES.index("Horsepower")


@pytest.fixture(scope="module")
def folder(spark):
    """Made-up cars: one constant feature, a few far-off labels, and Origins of one row each, so tied or only in the test rows."""
    draw = np.random.default_rng(3)
    rows = []
    for i in range(400):
        x = [int(draw.choice([4, 6, 8])), float(draw.integers(70, 400)), 100, int(draw.integers(1700, 5000)), round(float(draw.uniform(8, 24)), 1), int(draw.integers(70, 83))]
        mpg = 40 - x[0] - x[3] / 400 + x[4] / 5 + float(draw.normal()) + (40 if i % 45 == 0 else 0)
        rows.append((mpg, *x, f"Place {i}" if i < 24 else "ABC"[i % 3], f"car {i}"))
    path = tempfile.mkdtemp(prefix="odometer-test-")
    types = "MPG double, Cylinders int, Engine_Disp double, Horsepower int, Weight int, Accelerate double, Year int, Origin string, car_name string"
    spark.createDataFrame(rows, types).write.parquet(f"{path}/spec_records.parquet")
    return path


@pytest.fixture(scope="module")
def split(spark, folder):
    return prep.prepare(spark, folder, "test-reports", fit=False).split.toPandas()


@pytest.fixture(scope="module")
def fit(split):
    """Per-unit coefficients and intercept; a constant feature has the coefficient 0."""
    train = split[split.is_train]
    varying = [c for i, c in enumerate(FEATURES) if i != CONSTANT]
    beta, intercept = closed_form(train[varying].to_numpy(float), train[LABEL].to_numpy(), 0.01)
    return np.insert(beta, CONSTANT, 0.0), intercept


@pytest.fixture(scope="module")
def tested(split, fit):
    """The test rows with their error."""
    test = split[~split.is_train]
    return test.assign(error=test[LABEL] - test[FEATURES].to_numpy(float) @ fit[0] - fit[1])


def assert_quantile(value: float, q: float, values) -> None:
    """``value`` is at the rank of ``q`` among the values, or next to it."""
    ranked, at = np.sort(np.asarray(values, float)), math.ceil(q * len(values)) - 1
    assert ranked[max(at - 1, 0)] - 1e-3 <= value <= ranked[min(at + 1, len(ranked) - 1)] + 1e-3


def test_sides_by_origin(spark, folder, split):
    got = {r.Origin: (r.n_train, r.n_test, r.train_share) for r in training.split_balance_by_origin(spark, folder).collect()}
    assert got == {k: (g.is_train.sum(), (~g.is_train).sum(), g.is_train.mean()) for k, g in split.groupby("Origin")}
    assert {(1, 0, 1.0), (0, 1, 0.0)} < set(got.values())


def test_training_statistics(spark, folder, split):
    train, got = split[split.is_train], training.train_feature_stats(spark, folder).collect()
    assert [r.column_name for r in got] == [LABEL, *FEATURES]
    for r in got:
        x = train[r.column_name].to_numpy(float)
        assert list(r)[1:] == pytest.approx([len(x), x.mean(), x.std(), x.std(ddof=1), x.min(), x.max()], abs=1e-9)


def test_learned_values_of_every_stage(spark, folder, split, fit):
    train = split[split.is_train]
    order = sorted(train.Origin.value_counts().items(), key=lambda kv: (-kv[1], kv[0]))
    deviation = train[FEATURES].astype(float).std(ddof=1).to_numpy()
    want = {(0, "index", k): i for i, (k, _) in enumerate(order)} | {(3, "ridge", "intercept"): fit[1]}
    for i, name in enumerate(FEATURES):
        want |= {(1, "assemble", name): i, (2, "scale", name): deviation[i], (3, "ridge", name): fit[0][i] * deviation[i]}
    got = {(r.stage, r.kind, r.item): r.value for r in training.stages_fit(spark, folder).collect()}
    assert got == pytest.approx(want, rel=1e-4, abs=1e-6)
    printed = {r.term: r.coefficient for r in training.feature_coefficients(spark, folder).collect()}
    assert printed == {k: round(got[3, "ridge", k], 2 if k == "intercept" else 4) for k in ["intercept", *FEATURES]}


def test_errors_by_origin(spark, folder, tested):
    got = {r.Origin: r for r in training.test_metrics_by_origin(spark, folder).collect()}
    assert set(got) == set(tested.Origin)
    for origin, rows in tested.groupby("Origin"):
        r, spread = got[origin], rows[LABEL].var(ddof=0)
        assert (r.n_rows, r.mse, r.mae) == pytest.approx((len(rows), (rows.error**2).mean(), rows.error.abs().mean()), rel=1e-3)
        assert r.r2 == (pytest.approx(1 - (rows.error**2).mean() / spread, abs=1e-3) if len(rows) > 1 else None)


def test_outliers_and_quantiles(spark, folder, split, tested):
    far = tested[tested.error.abs() > 3 * math.sqrt((tested.error**2).mean())]
    got = {r.car_name: r.residual for r in training.residual_outliers(spark, folder).collect()}
    assert got == pytest.approx(dict(zip(far.car_name, far.error)), rel=1e-3) and got
    errors = {r.q: r.value for r in training.approx_abs_error_quantiles(spark, folder).collect()}
    assert list(errors) == [0.5, 0.9, 0.99]
    for q, value in errors.items():
        assert_quantile(value, q, tested.error.abs())
    quantiles = specs.approx_feature_quantiles(spark, folder).collect()
    assert len(quantiles) == 5 * (1 + len(FEATURES))
    for r in quantiles:
        assert_quantile(r.value, r.q, split[r.column_name])


def test_monitoring_compares_measured_with_predicted(spark):
    terms = {r.term: r.coefficient for r in training.ridge_fit(spark, SMALL).collect()}
    latest = requests.requests_table(spark, SMALL).toPandas().sort_values("requested_at").drop_duplicates("request_id", keep="last")
    latest["prediction"] = latest[FEATURES].to_numpy(float) @ [terms[c] for c in FEATURES] + terms["intercept"]
    pairs = spark.read.parquet(f"{SMALL}/mpg_measurements.parquet").toPandas().merge(latest[["request_id", "prediction"]], on="request_id")
    pairs = pairs.dropna(subset=["measured_mpg", "prediction"])
    pairs["error"] = pairs.measured_mpg - pairs.prediction
    want = [(len(g), (g.error**2).mean(), g.error.abs().mean()) for _, g in pairs.groupby(pairs.measured_at.dt.strftime("%Y-%m"))]
    got = sorted(requests.measured_model_monitoring(spark, SMALL).collect(), key=lambda r: r.month)
    assert len(got) == len(want) > 3
    for r, expected in zip(got, want):
        assert (r.n_pairs, r.mse, r.mae) == pytest.approx(expected, rel=1e-6)
