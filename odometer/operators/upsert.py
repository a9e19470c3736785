"""Upsert by key into a Parquet table, keeping the newest version of each key.

Without a transactional table format, the table is laid out in ranges of the key
(``bucket=<n>`` directories of ``rows_per_bucket`` consecutive keys). An upsert
reads only the buckets its new rows fall into, merges old and new rows keeping
the greatest version time per key (new rows win ties), and rewrites just those
buckets with dynamic partition overwrite. Keys that grow with time make recent
rows touch recent buckets only.

Rows carry a nullable payload: a newer version whose payload is null (for
example a request that can no longer be scored) replaces an older one and
hides it, so readers filter on the payload.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

BUCKET = "bucket"
ROWS_PER_BUCKET = 1_000_000


def bucket_of(key: str, rows_per_bucket: int):
    return F.floor(F.col(key) / rows_per_bucket).cast("long")


def read_existing(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def upsert_latest(
    updates: DataFrame,
    path: str,
    key: str,
    time: str,
    columns: Sequence[str],
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> None:
    """Merge ``updates`` into the table at ``path``: per key the row with the greatest ``time`` wins.

    ``updates`` may hold several versions per key and repeated rows. Running
    the same upsert twice leaves the table unchanged, and an older version
    never replaces a newer one.
    """
    spark = updates.sparkSession
    cols = [key, time, *[c for c in columns if c not in (key, time)]]
    fresh = updates.select(*cols).withColumn("_new", F.lit(1)).withColumn(BUCKET, bucket_of(key, rows_per_bucket))
    existing = read_existing(spark, path)
    if existing is not None:
        touched = fresh.select(BUCKET).distinct()
        old = existing.join(touched, BUCKET, "left_semi").select(*cols, F.lit(0).alias("_new"), BUCKET)
        fresh = fresh.unionByName(old)
    payload = [c for c in cols if c != key]
    merged = (
        fresh.groupBy(BUCKET, key)
        .agg(F.max_by(F.struct(*payload), F.struct(F.col(time), F.col("_new"))).alias("_row"))
        .select(key, "_row.*", BUCKET)
        .hint("rebalance", BUCKET)  # few files a bucket, several tasks for a large one
    )
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET)
        .parquet(path)
    )


def append_distinct(rows: DataFrame, path: str, key: Sequence[str]) -> None:
    """Append rows to the table at ``path`` unless a row with the same ``key`` is already there."""
    spark = rows.sparkSession
    fresh = rows.dropDuplicates(list(key))
    existing = read_existing(spark, path)
    if existing is not None:
        fresh = fresh.join(existing.select(*key), list(key), "left_anti")
    fresh.write.mode("append").parquet(path)


def insert_new_rows(rows: DataFrame, path: str, key: Sequence[str]) -> None:
    """Append the rows whose ``key`` values the table at ``path`` does not hold yet.

    Equal values, such as 0.0 and -0.0, count as one. Nothing is rewritten, and
    inserting the same rows again adds nothing.
    """
    fresh = rows.dropDuplicates(list(key))
    existing = read_existing(rows.sparkSession, path)
    if existing is not None:
        fresh = fresh.join(existing.select(*key), list(key), "left_anti")
    fresh.write.mode("append").parquet(path)
