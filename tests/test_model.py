"""The model jobs: the fit against the closed form, metrics against Spark's evaluator, persistence, splits."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from odometer.columns import FEATURES, LABEL
from odometer.operators import evaluation, model as mdl, ridge
from odometer.operators.splitting import random_split
from odometer.plans import order_model, persistence, prepare as prep, training
from tests.conftest import SMALL


def closed_form(x: np.ndarray, y: np.ndarray, reg: float) -> tuple[np.ndarray, float]:
    """Ridge as Spark ML defines it, computed directly from the rows with NumPy."""
    mu, my = x.mean(axis=0), y.mean()
    sd, sy = x.std(axis=0), y.std()
    z = (x - mu) / sd
    corr = z.T @ z / len(y)
    target = z.T @ ((y - my) / sy) / len(y)
    b = np.linalg.solve(corr + (reg / sy) * np.eye(x.shape[1]), target)
    beta = b * sy / sd
    return beta, my - beta @ mu


@pytest.fixture(scope="module")
def fitted(spark):
    return prep.prepare(spark, SMALL, "test-model", save=True)


def rows_of(df, columns):
    pdf = df.select(*columns).toPandas()
    return pdf[columns[1:]].to_numpy(dtype=float), pdf[columns[0]].to_numpy(dtype=float)


def test_pipeline_fit_matches_closed_form(fitted):
    x, y = rows_of(fitted.train, [LABEL, *FEATURES])
    beta, intercept = closed_form(x, y, 0.01)
    got_beta, got_intercept = mdl.raw_coefficients(fitted.model)
    np.testing.assert_allclose(got_beta, beta, rtol=1e-6, atol=1e-9)
    assert got_intercept == pytest.approx(intercept, rel=1e-6)


def test_a_written_split_is_fitted_without_a_cached_copy(spark, monkeypatch, fitted):
    frame, copies = type(fitted.split), []
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda df, *level: copies.append(df.columns) or persist(df, *level))
    again = prep.prepare(spark, SMALL, "test-model-again")
    assert copies == []
    np.testing.assert_allclose(mdl.raw_coefficients(again.model)[0], mdl.raw_coefficients(fitted.model)[0], rtol=1e-9)


def test_moment_fit_matches_pipeline_fit(fitted):
    n, beta, intercept = ridge.fit_from_moments(fitted.train, LABEL, FEATURES, 0.01)
    got_beta, got_intercept = mdl.raw_coefficients(fitted.model)
    assert n == fitted.train.count()
    np.testing.assert_allclose(beta, got_beta, rtol=1e-7, atol=1e-10)
    assert intercept == pytest.approx(got_intercept, rel=1e-7)


def test_metrics_match_spark_evaluator(fitted):
    scored = mdl.score(fitted.model, fitted.test)
    got = evaluation.evaluate(scored).first()
    for name in ("mse", "mae", "r2"):
        want = RegressionEvaluator(labelCol=LABEL, predictionCol="prediction", metricName=name).evaluate(scored)
        assert got[name] == pytest.approx(want, rel=1e-9)
    assert got["n_rows"] == fitted.test.count()


def test_split_report_counts_and_intercept(fitted):
    row = evaluation.split_report(fitted.split, fitted.model).first()
    assert row["n_train"] + row["n_test"] == fitted.cleaned.count()
    assert abs(row["n_test"] / (row["n_train"] + row["n_test"]) - 0.3) <= 0.02
    assert row["intercept"] == pytest.approx(mdl.intercept_of(fitted.model))


def test_reloaded_model_predicts_identically(spark, fitted):
    compared = persistence.reload_and_compare(fitted)
    assert compared.count() == fitted.test.count()
    assert compared.filter(~F.col("prediction_matches")).count() == 0


def test_saved_params_record_the_model_settings(spark, fitted):
    params = {(r.stage, r.param): r.value for r in mdl.saved_params(spark, fitted.model_path).collect()}
    assert params[(0, "inputCol")] == "Origin"
    assert params[(0, "stringOrderType")] == "frequencyDesc"
    assert params[(0, "handleInvalid")] == "error"
    assert params[(1, "inputCols")] == ",".join(FEATURES)
    assert params[(2, "withMean")] == "false" and params[(2, "withStd")] == "true"
    assert params[(3, "regParam")] == "0.01" and params[(3, "tol")] == "1.0E-6"
    assert params[(3, "elasticNetParam")] == "0.0" and params[(3, "maxIter")] == "100"


def test_scoring_keeps_rows_the_fitted_stages_would_reject(spark, fitted):
    # Made-up requests: an unseen Origin, a null Origin, a null and a NaN feature.
    rows = [
        (1, "Korean", 4, 120.0, 90, 2500, 15.0, 78),
        (2, None, 4, 120.0, 90, 2500, 15.0, 78),
        (3, "American", None, 120.0, 90, 2500, 15.0, 78),
        (4, "American", 4, float("nan"), 90, 2500, 15.0, 78),
    ]
    df = spark.createDataFrame(
        rows,
        "id int, Origin string, Cylinders int, Engine_Disp double, Horsepower int, Weight int, Accelerate double, Year int",
    )
    out = {r.id: r for r in mdl.score(fitted.model, df).collect()}
    beta, intercept = mdl.raw_coefficients(fitted.model)
    expected = intercept + float(np.dot(beta, [4, 120.0, 90, 2500, 15.0, 78]))
    assert out[1].OriginIndex is None and out[1].prediction == pytest.approx(expected, rel=1e-9)
    assert out[2].OriginIndex is None and out[2].prediction == pytest.approx(expected, rel=1e-9)
    assert out[3].prediction is None and out[4].prediction is None


def test_order_revenue_model_reproduces_known_values(spark):
    row = order_model.order_revenue_model(spark, SMALL).first()
    assert (row.n_train, row.n_test) == (1032, 441)
    assert round(row.mse, 2) == 3796.16
    assert round(row.mae, 2) == 48.17
    assert round(row.r2, 4) == 0.7324
    assert round(row.intercept, 2) == -265.52


def test_hash_split_agrees_with_md5_in_duckdb(spark):
    cleaned = prep.prepare(spark, SMALL, "test-hash", split="hash", fit=False).split
    got = {(r.Cylinders, r.Horsepower, r.Weight, r.Year): r.is_train for r in cleaned.select(*prep.HASH_KEY, "is_train").distinct().collect()}
    keys = list(got)
    con = duckdb.connect()
    con.execute("CREATE TABLE k (c INT, h INT, w INT, y INT)")
    con.executemany("INSERT INTO k VALUES (?, ?, ?, ?)", keys)
    want = con.sql(
        "SELECT c, h, w, y, CAST('0x' || substr(md5(concat_ws('|', '42', c, h, w, y)), 1, 8) AS BIGINT) % 10000 < 7000 FROM k"
    ).fetchall()
    assert all(got[(c, h, w, y)] == t for c, h, w, y, t in want)


def test_random_split_is_complete_disjoint_and_layout_free(spark):
    cleaned = prep.prepare(spark, SMALL, "test-split", fit=False).cleaned
    one = random_split(cleaned.repartition(1))
    many = random_split(cleaned.repartition(7, "car_name"))
    assert one.count() == cleaned.count()
    share = one.filter("is_train").count() / one.count()
    assert abs(share - 0.7) <= 0.02
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
    other_seed = random_split(cleaned, seed=7)
    assert other_seed.exceptAll(one).count() > 0


def test_sweep_first_config_equals_training_job(spark):
    sweep = {r.config_id: r for r in training.fit_config_sweep(spark, SMALL).collect()}
    trained = training.train_evaluate_model(spark, SMALL).first()
    ref = sweep[1]
    assert (ref.n_train, ref.n_test) == (trained.n_train, trained.n_test)
    for name in ("mse", "mae", "r2", "intercept"):
        assert getattr(ref, name) == pytest.approx(getattr(trained, name), rel=1e-7)
    assert sweep[7].n_features == 2 and sweep[2].reg_param == 0.0


def test_iterative_fit_reaches_the_closed_form(spark):
    closed = {r.term: r.coefficient for r in training.ridge_fit(spark, SMALL).collect()}
    iterated = {r.term: r.coefficient for r in training.iterative_ridge_fit(spark, SMALL).collect()}
    for term, value in closed.items():
        assert math.isclose(iterated[term], value, rel_tol=1e-3, abs_tol=1e-4)


def test_per_group_fit_matches_closed_form(fitted):
    result = {r.Origin: r for r in ridge.grouped_ridge(fitted.train, ["Origin"], LABEL, FEATURES, 0.01).collect()}
    x, y = rows_of(fitted.train.filter(F.col("Origin") == "European"), [LABEL, *FEATURES])
    beta, intercept = closed_form(x, y, 0.01)
    np.testing.assert_allclose(result["European"].coefficients, beta, rtol=1e-6, atol=1e-9)
    assert result["European"].intercept == pytest.approx(intercept, rel=1e-6)
    assert result["European"].n_train == len(y)


def test_ridge_on_a_constant_feature(spark):
    # Scaled features (1, 5), (2, 5), (3, 5) and labels 2, 4, 6: the constant feature gets 0.
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.0), (3.0, 5.0, 6.0)], "a double, b double, y double")
    fitted = mdl.fit_pipeline(df, label="y", features=["a", "b"], category=None)
    scaled = mdl.regression_of(fitted).coefficients.toArray()
    assert scaled[0] == pytest.approx(1.987827, abs=1e-6) and scaled[1] == 0.0
    assert mdl.intercept_of(fitted) == pytest.approx(0.024346, abs=1e-6)


def test_metric_edge_cases(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 5.0)], "MPG double, prediction double")
    row = evaluation.evaluate(df).first()
    assert row.mse == pytest.approx(5 / 3) and row.mae == pytest.approx(1.0) and row.r2 == pytest.approx(-1.5)
    constant = spark.createDataFrame([(1.0, 2.0), (1.0, 1.0)], "MPG double, prediction double")
    assert evaluation.evaluate(constant).first().r2 is None
    empty = spark.createDataFrame([], "MPG double, prediction double")
    row = evaluation.evaluate(empty).first()
    assert row.n_rows == 0 and row.mse is None and row.r2 is None
    with_null = spark.createDataFrame([(None, 1.0), (2.0, 2.0), (4.0, 3.0)], "MPG double, prediction double")
    row = evaluation.evaluate(with_null).first()
    assert row.n_rows == 2 and row.mse == pytest.approx(0.5)


def test_test_rows_never_change_the_fit(spark, fitted):
    # The same training rows with every test label replaced: the fitted values must not move.
    changed = fitted.split.withColumn("MPG", F.when(F.col("is_train"), F.col("MPG")).otherwise(F.lit(999.0)))
    refit = mdl.fit_pipeline(changed.filter("is_train").drop("is_train"))
    np.testing.assert_allclose(mdl.raw_coefficients(refit)[0], mdl.raw_coefficients(fitted.model)[0], rtol=1e-12)


def test_random_split_treats_signed_zeros_alike(spark):
    rows = spark.createDataFrame([(0.0, "a"), (-0.0, "a")] * 50, "x double, g string")
    sides = {r.is_train for r in random_split(rows).collect()}
    assert len(sides) == 1
