"""A ridge model kept current while specification rows arrive.

The stream's state is every distinct complete row (in RocksDB), so repeats never count
twice, and the moments of all of them. After each micro-batch the few moments give the
model's closed form, which is appended to a table; scoring jobs take the newest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odometer.columns import CONTENT, FEATURES, LABEL, REG_PARAM
from odometer.functions.values import all_present
from odometer.operators.model import coefficient_rows
from odometer.operators.ridge import moment_columns, moments_from_record, solve_ridge
from odometer.operators.upsert import read_existing
from odometer.streaming.common import StreamSource, canonical_key, use_rocksdb_state


def run_model_refit(spark: SparkSession, source: StreamSource, table: str, checkpoint: str) -> None:
    """Refit the model after each micro-batch of ``source`` into ``table``; resume from ``checkpoint``.

    A micro-batch replayed after a failure appends the same model again.
    """
    use_rocksdb_state(spark)
    columns = [LABEL, *FEATURES]
    raw = source.read(spark)
    content = raw.select(*[canonical_key(raw, c) for c in CONTENT])
    distinct = content.filter(all_present(content, CONTENT)).dropDuplicates(CONTENT)

    def publish(batch: DataFrame, batch_id: int) -> None:
        record = batch.first()
        if record is None or not record["_n"]:
            return
        n, mean, cov = moments_from_record(record.asDict(), len(columns))
        fit = solve_ridge(mean, cov, 0, range(1, len(columns)), REG_PARAM)
        model = coefficient_rows(spark, FEATURES, *fit)
        model.select("*", F.lit(n).cast("long").alias("n_rows"), F.lit(batch_id).cast("long").alias("batch_id")).coalesce(1).write.mode("append").parquet(table)

    query = (
        distinct.agg(*moment_columns(columns))
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_model(spark: SparkSession, table: str) -> DataFrame:
    """The model after the latest micro-batch: position, term, coefficient and n_rows, the rows it was fitted on.

    There are no rows while no complete specification has arrived.
    """
    models = read_existing(spark, table)
    if models is None:
        return spark.createDataFrame([], "position int, term string, coefficient double, n_rows long")
    newest = models.agg(F.max("batch_id")).first()[0]
    return models.where(F.col("batch_id") == newest).drop("batch_id").distinct()
