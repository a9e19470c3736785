"""What scored requests are worth: errors as of the measurement, ranges around predictions, and rescued requests.

All jobs predict with the model fitted on the training side of the repeatable split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odometer.columns import CONTENT, FEATURES, LABEL, PREDICTION, REG_PARAM, REQUEST_KEY, REQUEST_TIME
from odometer.functions.values import all_present, is_missing
from odometer.operators.joins import as_of_join, join_groups, kth_smallest
from odometer.operators.model import prediction_expr
from odometer.operators.ridge import fit_from_moments
from odometer.operators.versions import latest_versions
from odometer.plans.prepare import Prepared, prepare
from odometer.plans.requests import requests_table
from odometer.sources.tables import read_table

#: Share of cases that a prediction's range holds.
COVERAGE = 0.9


def prepared_prediction(spark: SparkSession, folder: str, job: str) -> tuple[Prepared, Column]:
    """The written repeatable split, and the prediction of the ridge model of its training side."""
    run = prepare(spark, folder, job, split="hash", fit=False)
    _, beta, intercept = fit_from_moments(run.train, LABEL, FEATURES, REG_PARAM)
    return run, prediction_expr(FEATURES, beta, intercept)


def measurement_errors_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The error of each lab measurement against the request version that was valid when it was taken.

    Later corrections of a request do not change the record. The prediction is null where
    there was no version yet or the valid one lacks a feature.
    """
    _, prediction = prepared_prediction(spark, folder, "measurement_errors_as_of")
    versions = requests_table(spark, folder)
    scored = versions.select(REQUEST_KEY, REQUEST_TIME, F.when(all_present(versions, FEATURES), prediction).alias(PREDICTION))
    measured = read_table(spark, folder, "mpg_measurements").select("measurement_id", REQUEST_KEY, "measured_at", "measured_mpg")
    rows = as_of_join(measured.where(~is_missing(measured, "measured_mpg")), scored, REQUEST_KEY, "measured_at", REQUEST_TIME)
    error = (F.col("measured_mpg") - F.col(PREDICTION)).alias("error")
    return rows.select("measurement_id", REQUEST_KEY, "measured_at", REQUEST_TIME, "measured_mpg", PREDICTION, error)


def prediction_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """The prediction of every current request with a range that holds its true MPG in 90 % of cases.

    A range is as wide as the errors on test rows with as many cylinders ask (split
    conformal prediction). Bounds are null where there are too few such rows.
    """
    run, prediction = prepared_prediction(spark, folder, "prediction_intervals")
    errors = run.test.select("Cylinders", F.abs(F.col(LABEL) - prediction).alias("half_width"))
    tenths = round(COVERAGE * 10)
    rank = F.floor((F.col("n") * tenths + tenths + 9) / 10)  # COVERAGE * (n + 1), rounded up
    widths = kth_smallest(errors, "Cylinders", "half_width", COVERAGE, rank).select("Cylinders", "half_width")
    current = latest_versions(requests_table(spark, folder).select(REQUEST_KEY, REQUEST_TIME, *FEATURES), REQUEST_KEY, REQUEST_TIME)
    scored = current.where(all_present(current, FEATURES)).select(REQUEST_KEY, "Cylinders", prediction.alias(PREDICTION))
    around = join_groups(scored, widths, "Cylinders", "left")
    return around.select(REQUEST_KEY, PREDICTION, (F.col(PREDICTION) - F.col("half_width")).alias("lower"), (F.col(PREDICTION) + F.col("half_width")).alias("upper"))


def complete_and_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Current requests that lack a feature, filled with their car model's median and scored.

    Requests whose model is unknown cannot be filled; they are kept in the run folder's
    ``quarantine`` table.
    """
    run, prediction = prepared_prediction(spark, folder, "complete_and_score_requests")
    current = latest_versions(requests_table(spark, folder).select(REQUEST_KEY, REQUEST_TIME, "car_name", *FEATURES), REQUEST_KEY, REQUEST_TIME)
    lacking = current.where(~all_present(current, FEATURES))
    wanted = lacking.select("car_name").distinct()
    medians = run.cleaned.select(*CONTENT).join(wanted, "car_name", "left_semi").groupBy("car_name")
    medians = medians.agg(*[F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {c})").alias(f"median_{c}") for c in FEATURES])
    known = lacking.join(medians, "car_name", "left")
    unknown = F.col(f"median_{FEATURES[0]}").isNull()
    known.where(unknown).select(lacking.columns).write.parquet(f"{run.run}/quarantine")
    filled = F.array_compact(F.array(*[F.when(is_missing(lacking, c), F.lit(c)) for c in FEATURES])).alias("filled")
    values = [F.when(is_missing(lacking, c), F.col(f"median_{c}")).otherwise(F.col(c)).cast(lacking.schema[c].dataType).alias(c) for c in FEATURES]
    return known.where(~unknown).select(REQUEST_KEY, REQUEST_TIME, filled, *values).withColumn(PREDICTION, prediction)
