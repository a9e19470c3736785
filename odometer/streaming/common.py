"""Stream sources and settings shared by the streaming jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from odometer.functions.values import hashable
from odometer.workspace import table_path

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Longer than any backfill reaches back.
MAX_FILE_AGE = "36500d"


@dataclass
class StreamSource:
    """A directory of Parquet files read as a stream.

    Files are taken whatever their date: Spark's default would skip, without an
    error, those dated a week or more before the newest one seen. ``directory`` may
    be a glob, ``pattern`` selects files by name, and ``max_files_per_trigger``
    bounds each micro-batch.
    """

    directory: str
    schema: StructType
    pattern: str = "*.parquet"
    max_files_per_trigger: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(self.schema).option("pathGlobFilter", self.pattern).option("maxFileAge", MAX_FILE_AGE)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        return reader.parquet(self.directory)


def table_source(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> StreamSource:
    """Stream the table ``name``.parquet of a data folder, one file or a directory of them (schema from a footer).

    A stream takes a single file only through a glob, so the name is written as one.
    """
    schema = spark.read.parquet(table_path(folder, name)).schema
    return StreamSource(table_path(folder, f"[{name[0]}]{name[1:]}"), schema, max_files_per_trigger=max_files_per_trigger)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB: on local disk of each executor, checkpointed to the shared folder.

    State of deduplication grows with the number of distinct rows; RocksDB
    keeps it off the JVM heap. The provider of an existing checkpoint is
    fixed when it was created, so this only affects new queries.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def canonical_key(df: DataFrame, name: str) -> Column:
    """The column with -0.0 turned into 0.0 and every NaN into one NaN, so equal values have equal state keys."""
    return hashable(df, name).alias(name)
