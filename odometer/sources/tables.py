"""Parquet tables: read by name, write by replacing, describe the stored schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odometer.workspace import table_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a data folder, with its stored schema."""
    return spark.read.parquet(table_path(folder, name))


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet directory with the schema stored in its files."""
    return spark.read.parquet(path)


def parquet_sink(df: DataFrame, path: str) -> None:
    """Write ``df`` unpartitioned to ``path``, replacing whatever the directory held."""
    df.write.mode("overwrite").parquet(path)


def write_and_reread(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (replacing it) and return the written table.

    Reading back the written files cuts the lineage: later stages start from a
    stable, deterministic file scan instead of recomputing shuffles.
    """
    parquet_sink(df, path)
    return df.sparkSession.read.parquet(path)


def schema_report(df: DataFrame) -> DataFrame:
    """One row per column: position (from 1), column_name, data_type and n_rows.

    The column list is the DataFrame's schema (metadata the driver holds); the
    row count is one Spark aggregate, fanned out to one row per column.
    """
    rows = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.col("n_rows").alias("n_rows"),
        )
        for i, field in enumerate(df.schema.fields)
    ]
    return (
        df.agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.explode(F.array(*rows)).alias("c"))
        .select("c.*")
    )
