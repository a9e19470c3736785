"""A record of what jobs wrote: which table or model is the newest for a data folder.

Every run writes to a folder of its own and replaces nothing, so readers are never cut
off. A run is recorded only after its output is complete; the newest entry counts.
"""

from __future__ import annotations

import time

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from odometer.operators.upsert import read_existing
from odometer.workspace import shared_root

WRITTEN = "name string, folder string, path string, written_at double"


def outputs_table(spark: SparkSession) -> str:
    """Where the record is kept: a row per complete output."""
    return f"{shared_root(spark)}/odometer/outputs"


def record_output(spark: SparkSession, name: str, folder: str, path: str) -> None:
    """Note that ``path`` now holds the newest output called ``name`` for a data folder."""
    spark.createDataFrame([(name, folder, path, time.time())], WRITTEN).write.mode("append").parquet(outputs_table(spark))


def latest_output(spark: SparkSession, name: str, folder: str) -> str | None:
    """The path of the newest output called ``name`` for a data folder; None if there is none."""
    known = read_existing(spark, outputs_table(spark))
    if known is None:
        return None
    return known.filter((F.col("name") == name) & (F.col("folder") == folder)).agg(F.max_by("path", "written_at")).first()[0]
