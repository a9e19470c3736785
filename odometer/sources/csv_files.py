"""CSV files on a file system, read with Spark's CSV reader.

``read_csv`` is the header-and-inference read of the original cleaning job
(permissive: short rows are padded with nulls, extra fields dropped, empty
fields null, CRLF accepted). Inference costs an extra full pass over the
files; passing the declared ``schema`` avoids it and pins the types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from odometer.operators.cleaning import clean, rename_column
from odometer.sources.csv_lines import SPEC_SCHEMA
from odometer.sources.tables import write_and_reread


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read CSV files with a header line; infer the types unless ``schema`` is given."""
    reader = spark.read.option("header", True).option("mode", "PERMISSIVE")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def clean_csv_files(spark: SparkSession, path: str, out: str, schema: StructType = SPEC_SCHEMA) -> DataFrame:
    """The cleaning job over specification CSV files: read, drop repeats and incomplete rows,
    rename 'Engine Disp' to 'Engine_Disp', and write Parquet to ``out`` (replacing it)."""
    rows = read_csv(spark, path, schema)
    cleaned = rename_column(clean(rows, rows.columns), "Engine Disp", "Engine_Disp")
    return write_and_reread(cleaned, out)
