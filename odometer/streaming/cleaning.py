"""Streaming cleaning: clean spec rows batch by batch into a Parquet sink, and keep the cleaning counts.

The sink must hold each cleaned row once however the input is cut into
micro-batches, so deduplication is global: the query's state store holds
every distinct cleaned row seen so far (keyed by the nine content values).
That state grows with the number of distinct rows, not with the raw volume,
and lives in RocksDB. No watermark bounds it, because a repeat may arrive
at any time (files are reloaded and backfilled) and no row may be dropped
for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odometer.columns import CONTENT
from odometer.functions.values import all_present
from odometer.streaming.common import StreamSource, canonical_key, use_rocksdb_state


def run_clean_ingest(spark: SparkSession, source: StreamSource, sink: str, checkpoint: str) -> None:
    """Clean everything available in ``source`` into the Parquet ``sink``; resume from ``checkpoint``."""
    use_rocksdb_state(spark)
    raw = source.read(spark)
    content = raw.select(*[canonical_key(raw, c) for c in CONTENT])
    cleaned = content.filter(all_present(content, CONTENT)).dropDuplicates(CONTENT)
    query = (
        cleaned.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_cleaning_report(spark: SparkSession, source: StreamSource, table: str, checkpoint: str) -> None:
    """Keep raw, distinct and complete row counts of everything read so far in the Parquet ``table``.

    One query unions the raw stream (counted as is) with its deduplicated
    content (counted once per distinct row, and as complete when it has no
    null or NaN), and aggregates both by kind. After every micro-batch its
    running counts are appended to ``table`` under the batch id, so the table
    keeps the history of the counts and never loses a published value; a
    replayed batch appends the same counts again.
    """
    use_rocksdb_state(spark)
    raw = source.read(spark)
    content = raw.select(*[canonical_key(raw, c) for c in CONTENT])
    distinct = content.dropDuplicates(CONTENT).select(
        F.lit("distinct").alias("kind"), all_present(content, CONTENT).alias("complete")
    )
    every = raw.select(F.lit("raw").alias("kind"), F.lit(False).alias("complete"))
    counts = every.unionByName(distinct).groupBy("kind").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("complete")).alias("n_complete")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(table)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def cleaning_report_history(spark: SparkSession, table: str) -> DataFrame:
    """The counts after each micro-batch: batch_id, raw_rows, distinct_rows, complete_rows."""
    counts = spark.read.parquet(table)
    return counts.groupBy("batch_id").agg(
        F.coalesce(F.max(F.when(F.col("kind") == "raw", F.col("n"))), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.coalesce(F.max(F.when(F.col("kind") == "distinct", F.col("n"))), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.coalesce(F.max(F.when(F.col("kind") == "distinct", F.col("n_complete"))), F.lit(0))
        .cast("bigint")
        .alias("complete_rows"),
    )


def read_cleaning_report(spark: SparkSession, table: str) -> DataFrame:
    """The one-row report (raw_rows, distinct_rows, complete_rows) of the latest micro-batch."""
    history = cleaning_report_history(spark, table)
    return history.orderBy(F.col("batch_id").desc()).limit(1).drop("batch_id")
