"""Keeping a fitted model current: feature drift of its requests, retraining with lab measurements, and what monthly refits gain."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odometer.columns import CATEGORY, CONTENT, FEATURES, LABEL, PREDICTION, REG_PARAM, REQUEST_KEY, REQUEST_TIME, SPLIT_SEED, TRAIN_FRACTION
from odometer.functions.metrics import regression_metric_columns
from odometer.functions.values import all_present, utc_month
from odometer.operators.cleaning import equal_rows_together
from odometer.operators.drift import column_drift
from odometer.operators.evaluation import evaluate
from odometer.operators.model import fit_pipeline, intercept_of, prediction_expr, save_model, score
from odometer.operators.ridge import merged_moments, moment_columns, moments_from_record, solve_ridge
from odometer.operators.splitting import hash_split, test_rows, train_rows
from odometer.operators.versions import latest_versions
from odometer.plans.prepare import prepare, raw_specs
from odometer.plans.requests import measurement_consensus, requests_table
from odometer.plans.specs import cleaned_rows
from odometer.sources.tables import write_and_reread
from odometer.workspace import run_folder


def request_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC month and feature: how far the current requests have moved from the cleaned rows.

    Shows that a model meets other vehicles than it learned from before measured errors can.
    """
    current = latest_versions(requests_table(spark, folder).select(REQUEST_KEY, REQUEST_TIME, *FEATURES), REQUEST_KEY, REQUEST_TIME)
    drift = column_drift(current, cleaned_rows(spark, folder), utc_month(F.col(REQUEST_TIME)), FEATURES)
    return drift.withColumnsRenamed({"period": "month", "period_mean": "request_mean", "baseline_mean": "cleaned_mean"})


def labelled_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Current requests with all features and their mean measured MPG as the label."""
    requests = requests_table(spark, folder).select(REQUEST_KEY, REQUEST_TIME, *FEATURES, CATEGORY)
    measured = measurement_consensus(spark, folder).select(REQUEST_KEY, F.col("mean_mpg").alias(LABEL))
    rows = latest_versions(requests, REQUEST_KEY, REQUEST_TIME).join(measured, REQUEST_KEY)
    return rows.where(all_present(rows, [LABEL, *FEATURES])).select(REQUEST_KEY, LABEL, *FEATURES, CATEGORY)


def retrain_with_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the current model with one that also learned from measured requests.

    Measured requests are split by a hash of their id; both models are evaluated on the
    held-out side, which neither has seen. The retrained pipeline is saved in the run
    folder for scoring.
    """
    run = prepare(spark, folder, "retrain_with_measurements", split="hash")
    labelled = write_and_reread(hash_split(labelled_requests(spark, folder), [REQUEST_KEY], TRAIN_FRACTION, SPLIT_SEED), f"{run.run}/labelled")
    columns = [LABEL, *FEATURES, CATEGORY]
    more = run.train.select(columns).union(train_rows(labelled).select(columns))
    retrained = fit_pipeline(more)
    save_model(retrained, f"{run.run}/retrained")

    def report(name: str, model: PipelineModel, train: DataFrame) -> DataFrame:
        return evaluate(score(model, test_rows(labelled), with_index=False)).select(
            F.lit(name).alias("model"),
            F.lit(train.count()).cast("long").alias("n_train"),
            F.col("n_rows").alias("n_test"),
            "mse",
            "mae",
            "r2",
            F.lit(intercept_of(model)).alias("intercept"),
        )

    return report("current", run.model, run.train).union(report("retrained", retrained, more))


def first_loads(raw: DataFrame) -> DataFrame:
    """Each distinct complete row of the specifications with ``first``, the time of its first load."""
    complete = raw.where(all_present(raw, CONTENT))
    together = equal_rows_together(complete, CONTENT, most_rows=raw.count())
    return together.groupBy(*CONTENT).agg(F.min("loaded_at").alias("first"))


def monthly_retrain_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: the error on its new rows of a model fitted on all earlier months, and of the first month's model.

    A cleaned row belongs to the UTC month of its first load, so reloads are never new. The
    rows are aggregated to moments per month; the models come from their running totals.
    """
    dated = first_loads(raw_specs(spark, folder)).select(LABEL, *FEATURES, utc_month(F.col("first")).alias("month"))
    rows = write_and_reread(dated, f"{run_folder(spark, 'monthly_retrain_backtest')}/rows")
    columns = [LABEL, *FEATURES]
    records = rows.groupBy("month").agg(*moment_columns(columns)).orderBy("month").collect()  # one row per month
    parts = [moments_from_record(r.asDict(), len(columns)) for r in records]
    fits = []
    for i in range(1, len(parts)):
        n_train, mean, cov = merged_moments(parts[:i])
        fits.append((records[i].month, n_train, *solve_ridge(mean, cov, 0, range(1, len(columns)), REG_PARAM)))
    models = spark.createDataFrame(fits, "month date, n_train long, beta array<double>, intercept double")
    if not fits:
        return models.select("month", "n_train", *[F.lit(None).cast(t).alias(c) for c, t in (("n_test", "long"), ("mse", "double"), ("mae", "double"), ("r2", "double"), ("frozen_mse", "double"))])
    by_month = F.aggregate(F.zip_with("beta", F.array(*[F.col(c).cast("double") for c in FEATURES]), lambda b, x: b * x), F.col("intercept"), lambda a, x: a + x)
    scored = rows.join(F.broadcast(models), "month").select("month", "n_train", LABEL, by_month.alias(PREDICTION), prediction_expr(FEATURES, *fits[0][2:]).alias("frozen"))
    metrics = regression_metric_columns(LABEL, PREDICTION)
    frozen = regression_metric_columns(LABEL, "frozen")["mse"].alias("frozen_mse")
    return scored.groupBy("month", "n_train").agg(metrics["n_rows"].alias("n_test"), *[metrics[m].alias(m) for m in ("mse", "mae", "r2")], frozen)
