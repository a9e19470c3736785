"""Model persistence jobs: save, reload and score; audit a saved model; score delivered requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odometer.columns import CONTENT, LABEL, PREDICTION, REQUEST_KEY, REQUEST_TIME
from odometer.operators import model as mdl
from odometer.operators.cleaning import drop_duplicates, select_columns as select_cols
from odometer.plans.prepare import Prepared, prepare
from odometer.sources.outputs import latest_output, record_output
from odometer.sources.tables import read_table


# The saved pipeline's name in the record of outputs.
MODEL = "model"


def saved_run(spark: SparkSession, folder: str, job: str) -> Prepared:
    """Clean, split, fit and save the pipeline, and record the saved directory (the run's model_path)."""
    run = prepare(spark, folder, job, save=True)
    record_output(spark, MODEL, folder, run.model_path)
    return run


def saved_model(spark: SparkSession, folder: str) -> str:
    """The directory of the pipeline last saved for this data folder; one is fitted only if there is none."""
    return latest_output(spark, MODEL, folder) or saved_run(spark, folder, "saved_model").model_path


def reload_and_compare(run: Prepared) -> DataFrame:
    """Score the test rows with the fitted and the reloaded pipeline, side by side.

    Both pipelines are applied in one plan over the same rows, so no join is
    needed to pair the predictions.
    """
    reloaded = mdl.load_model(run.model_path)
    before = mdl.score(run.model, run.test).select(*CONTENT, F.col(PREDICTION).alias("_before"))
    after = mdl.score(reloaded, before)
    return after.select(
        *CONTENT,
        PREDICTION,
        F.coalesce(F.col(PREDICTION) == F.col("_before"), F.col(PREDICTION).isNull() & F.col("_before").isNull()).alias(
            "prediction_matches"
        ),
    )


def save_reload_score(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows scored by the reloaded pipeline, with whether each prediction equals the one before saving."""
    return reload_and_compare(saved_run(spark, folder, "save_reload_score"))


def select_columns(spark: SparkSession, folder: str) -> DataFrame:
    """MPG and prediction of the reloaded pipeline's scored test rows."""
    scored = reload_and_compare(saved_run(spark, folder, "select_columns"))
    return select_cols(scored, [LABEL, PREDICTION])


def saved_model_params(spark: SparkSession, folder: str) -> DataFrame:
    """The recorded parameters of the saved pipeline, one row per stage and parameter."""
    return mdl.saved_params(spark, saved_model(spark, folder))


def score_saved(spark: SparkSession, model_path: str, requests: DataFrame) -> DataFrame:
    """Score every distinct request version with a saved pipeline: request_id, requested_at, prediction.

    Exact copies of a version are dropped first; a version with a null or NaN
    feature gets a null prediction, and Origin does not take part.
    """
    fitted = mdl.load_model(model_path)
    features = mdl.feature_names(fitted)
    versions = drop_duplicates(requests.select(REQUEST_KEY, REQUEST_TIME, *features), [REQUEST_KEY, REQUEST_TIME])
    return mdl.score(fitted, versions, with_index=False).select(REQUEST_KEY, REQUEST_TIME, PREDICTION)


def saved_model_score(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct (request_id, requested_at) of score_requests scored by the saved pipeline."""
    return score_saved(spark, saved_model(spark, folder), read_table(spark, folder, "score_requests"))
