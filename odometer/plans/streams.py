"""The streaming jobs, run over a data folder's tables until all available input is processed.

Each run keeps its sink and checkpoint in a fresh run folder. Calling a ``run_*`` function
of ``odometer.streaming`` again with the same checkpoint resumes where the run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from odometer.plans.persistence import saved_model
from odometer.plans.requests import predictions_of, quarantined_of
from odometer.streaming.cleaning import read_cleaning_report, run_clean_ingest, run_cleaning_report
from odometer.streaming.common import table_source
from odometer.streaming.daily_counts import final_daily_counts, run_daily_counts
from odometer.streaming.refit import current_model, run_model_refit
from odometer.streaming.scoring import run_score_requests
from odometer.workspace import run_folder


def streaming_clean_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned rows the streaming ingest wrote to its Parquet sink after reading spec_records."""
    run = run_folder(spark, "streaming_clean_ingest")
    run_clean_ingest(spark, table_source(spark, folder, "spec_records"), f"{run}/sink", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/sink")


def streaming_cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    """raw_rows, distinct_rows and complete_rows as the streaming report holds them after reading spec_records."""
    run = run_folder(spark, "streaming_cleaning_report")
    run_cleaning_report(spark, table_source(spark, folder, "spec_records"), f"{run}/counts", f"{run}/checkpoint")
    return read_cleaning_report(spark, f"{run}/counts")


def streaming_origin_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows per UTC load day and Origin, as the windowed stream emits them, once the input has ended."""
    run = run_folder(spark, "streaming_origin_daily_counts")
    run_daily_counts(spark, table_source(spark, folder, "spec_records"), f"{run}/sink", f"{run}/checkpoint")
    return final_daily_counts(spark, f"{run}/sink", f"{run}/checkpoint")


def scored_requests(spark: SparkSession, folder: str, job: str) -> str:
    """Stream score_requests through the saved model; returns the run folder with ``predictions`` and ``quarantine``."""
    run, source = run_folder(spark, job), table_source(spark, folder, "score_requests")
    run_score_requests(spark, source, saved_model(spark, folder), f"{run}/predictions", f"{run}/quarantine", f"{run}/checkpoint")
    return run


def streaming_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The current prediction of every request after streaming score_requests through the saved model."""
    return predictions_of(spark.read.parquet(f"{scored_requests(spark, folder, 'streaming_score_requests')}/predictions"))


def streaming_score_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The request versions that the streaming scorer could not score because a feature is missing."""
    return quarantined_of(spark.read.parquet(f"{scored_requests(spark, folder, 'streaming_score_quarantine')}/quarantine"))


def streaming_model_refit(spark: SparkSession, folder: str) -> DataFrame:
    """The MPG model after streaming spec_records, fitted on every distinct complete row."""
    run = run_folder(spark, "streaming_model_refit")
    run_model_refit(spark, table_source(spark, folder, "spec_records"), f"{run}/models", f"{run}/checkpoint")
    return current_model(spark, f"{run}/models")
