"""Streaming counts of raw spec rows per UTC load day and Origin, emitted when final.

Event time is loaded_at; windows are UTC calendar days. The watermark trails
the latest load time by the allowed lateness (14 days, longer than any
backfill), and in append mode a day's counts are written once, when the
watermark passes the end of the day. State holds only the open days.

When the input ends, the days still open are final too: they are read from
the query's state with Spark's state data source and added to the emitted
ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odometer.functions.values import utc_date
from odometer.streaming.common import StreamSource

LATENESS = "14 days"


def run_daily_counts(spark: SparkSession, source: StreamSource, sink: str, checkpoint: str) -> None:
    """Count rows per day window and Origin from ``source`` into ``sink``; resume from ``checkpoint``."""
    raw = source.read(spark)
    counts = (
        raw.withWatermark("loaded_at", LATENESS)
        .groupBy(F.window("loaded_at", "1 day"), F.col("Origin"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(utc_date(F.col("window.start")).alias("day"), "Origin", "n_rows")
    )
    query = (
        counts.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def final_daily_counts(spark: SparkSession, sink: str, checkpoint: str) -> DataFrame:
    """All day counts once the input has ended: the emitted days plus the days still held open in state."""
    emitted = spark.read.parquet(sink).select("day", "Origin", "n_rows")
    state = spark.read.format("statestore").load(checkpoint)
    # The state value is the count's aggregation buffer: a single long field.
    buffer = state.schema["value"].dataType.fields[0].name
    still_open = state.select(
        utc_date(F.col("key.window.start")).alias("day"),
        F.col("key.Origin").alias("Origin"),
        F.col("value").getField(buffer).alias("n_rows"),
    )
    return emitted.unionByName(still_open)
