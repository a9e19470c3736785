"""Streaming scoring of requests with a saved model, upserted by request_id.

Each micro-batch is scored and merged into the predictions table (see
``operators.upsert``): a version replaces the stored one only when it is
newer, so late or resent versions never overwrite a newer one, and a newer
version lacking a feature hides the stored prediction and is quarantined.
The merge is idempotent, so a micro-batch replayed after a failure changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from odometer.operators.model import load_model
from odometer.operators.upsert import ROWS_PER_BUCKET
from odometer.plans.requests import upsert_predictions
from odometer.streaming.common import StreamSource


def run_score_requests(
    spark: SparkSession, source: StreamSource, model_path: str, table: str, quarantine: str, checkpoint: str, rows_per_bucket: int = ROWS_PER_BUCKET
) -> None:
    """Score every request version available in ``source`` into the predictions ``table``."""
    fitted = load_model(model_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Each step reads few columns or few rows of the files, which costs less than a cached copy.
        upsert_predictions(fitted, batch, table, quarantine, rows_per_bucket, quarantine_all=True)

    query = (
        source.read(spark)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
