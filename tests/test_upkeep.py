"""Feature drift and retraining against NumPy over the same rows."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from odometer.columns import CONTENT, FEATURES
from odometer.operators.drift import column_drift
from odometer.plans import requests, specs, training, upkeep
from tests.conftest import ODD, SMALL


def distance(a: np.ndarray, b: np.ndarray) -> float:
    points = np.union1d(a, b)
    return max(abs(np.searchsorted(np.sort(a), points, "right") / len(a) - np.searchsorted(np.sort(b), points, "right") / len(b)))


@pytest.mark.parametrize("folder", [SMALL, ODD], ids=["sf0.001", "odd"])
def test_drift_of_request_features(spark, folder):
    current = requests.latest_request_versions(spark, folder).select(F.date_format("requested_at", "yyyy-MM-01").alias("month"), *FEATURES).toPandas()
    cleaned = specs.clean_spec_records(spark, folder).toPandas()
    got = upkeep.request_feature_drift(spark, folder)
    assert got.columns == ["month", "feature", "n_values", "n_missing", "request_mean", "cleaned_mean", "distance"]
    got = {(str(r.month), r.feature): r[2:] for r in got.collect()}
    months = {m: rows for m, rows in current.groupby("month")}
    assert set(got) == {(m, f) for m in months for f in FEATURES}
    for (month, feature), found in got.items():
        column, known = months[month][feature].astype(float), cleaned[feature].to_numpy(float)
        values = column.dropna().to_numpy()
        assert found[:2] == (len(values), column.isna().sum())
        assert found[2:] == pytest.approx((values.mean(), known.mean(), distance(values, known)))


def test_drift_without_values_or_baseline(spark):
    rows = spark.createDataFrame([(1, None), (1, float("nan")), (2, 5.0), (None, 5.0)], "p int, x double")
    known = spark.createDataFrame([(5.0,), (7.0,), (None,)], "x double")
    got = {r.period: tuple(r)[2:] for r in column_drift(rows, known, F.col("p"), ["x"]).collect()}
    assert got == {1: (0, 2, None, 6.0, None), 2: (1, 0, 5.0, 6.0, 0.5)}
    assert column_drift(rows, known.limit(0), F.col("p"), ["x"]).where("distance IS NOT NULL OR baseline_mean IS NOT NULL").count() == 0
    assert column_drift(rows.limit(0), known, F.col("p"), ["x"]).count() == 0


def test_retrained_model_is_compared_on_unseen_requests(spark):
    def side(key: str) -> bool:
        return int(hashlib.md5(key.encode()).hexdigest()[:8], 16) % 10_000 < 7_000

    def ridge(rows: np.ndarray) -> np.ndarray:
        """Coefficients and intercept of the fit with penalty 0.01 over the label's deviation."""
        y, x = rows[:, 0], rows[:, 1:]
        z = (x - x.mean(axis=0)) / x.std(axis=0)
        beta = np.linalg.solve(z.T @ z / len(y) + 0.01 / y.std(ddof=1) * np.eye(x.shape[1]), z.T @ (y - y.mean()) / len(y)) / x.std(axis=0)
        return np.append(beta, y.mean() - beta @ x.mean(axis=0))

    measured = requests.measurement_consensus(spark, SMALL).select("request_id", "mean_mpg")
    rows = requests.latest_request_versions(spark, SMALL).join(measured, "request_id").select("request_id", "mean_mpg", *FEATURES).toPandas().dropna()
    chosen = rows.request_id.map(lambda i: side(f"42|{i}")).to_numpy(bool)
    labelled = rows.drop(columns="request_id").to_numpy(float)
    cleaned = specs.clean_spec_records(spark, SMALL).select(CONTENT).toPandas()
    sides = [side("|".join(map(str, (42, *r)))) for r in cleaned[["Cylinders", "Horsepower", "Weight", "Year"]].itertuples(index=False)]
    train = cleaned[sides][["MPG", *FEATURES]].to_numpy(float)

    got = {r.model: r for r in upkeep.retrain_with_measurements(spark, SMALL).collect()}
    assert set(got) == {"current", "retrained"}
    assert got["current"].intercept == pytest.approx(training.train_evaluate_hash_split(spark, SMALL).first().intercept, rel=1e-6)
    held = labelled[~chosen]
    for name, learned in {"current": train, "retrained": np.concatenate((train, labelled[chosen]))}.items():
        fit, found = ridge(learned), got[name]
        error = held[:, 0] - held[:, 1:] @ fit[:-1] - fit[-1]
        assert (found.n_train, found.n_test) == (len(learned), len(held))
        assert found.intercept == pytest.approx(fit[-1], rel=1e-4)
        assert (found.mse, found.mae, found.r2) == pytest.approx(((error**2).mean(), abs(error).mean(), 1 - (error**2).mean() / held[:, 0].var()), rel=1e-4)
