"""Cleaning: drop incomplete rows, drop repeated rows, rename and select columns.

Every operator is a DataFrame transformation, so a chain of them is one
plan that Catalyst optimises as a whole (the completeness filter, for
instance, is pushed below the deduplication's shuffle). Those that group equal
rows count their input when called, to size that shuffle; the rest is lazy.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odometer.columns import CONTENT
from odometer.functions.values import all_present, is_floating

# Rows that a task groups, on average, at most. A distinct row takes a few hundred bytes of its memory.
ROWS_PER_PARTITION = 400_000


def drop_nulls(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null, or NaN in a floating-point column, in any of ``subset`` (default all).

    The same rows ``na.drop()`` drops, written as explicit ``IS NOT NULL`` /
    ``NOT isnan`` conjuncts so the null tests reach the Parquet scan as pushed
    filters (row groups without the values can be skipped).
    """
    return df.filter(all_present(df, list(subset) if subset else df.columns))


def equal_rows_together(df: DataFrame, columns: Sequence[str], most_rows: int | None = None) -> DataFrame:
    """Shuffle rows so that those equal in ``columns`` share a partition, ready to be grouped there.

    When most rows are distinct, grouping them before the shuffle saves nothing and
    holds nearly all rows of a scan task in memory. Floating-point columns take no part:
    grouping normalises them, and would shuffle once more.

    The number of partitions grows with the rows, so that a task's memory does not. It is
    at least ``spark.sql.shuffle.partitions``, and that for a stream. Rows are counted
    first, which for a stored table reads only its files' footers; where counting would
    repeat costly steps, give ``most_rows``, a number that they cannot exceed.
    """
    keys = [F.col(f"`{c}`") for c in columns if not is_floating(df, c)]
    if not keys:
        return df
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if not df.isStreaming:
        rows = df.count() if most_rows is None else most_rows
        partitions = max(partitions, math.ceil(rows / ROWS_PER_PARTITION))
    return df.repartition(partitions, *keys)


def drop_duplicates(df: DataFrame, subset: Sequence[str] | None = None, most_rows: int | None = None) -> DataFrame:
    """Keep one copy of rows equal in ``subset`` (default every column).

    Spark compares null = null, NaN = NaN and 0.0 = -0.0 here. ``most_rows`` is that of
    ``equal_rows_together``.
    """
    columns = list(subset) if subset else df.columns
    return equal_rows_together(df, columns, most_rows).dropDuplicates(columns)


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename ``old`` to ``new`` keeping position, type and rows.

    Unlike ``withColumnRenamed`` this refuses a missing source column and a
    target name the table already has, both of which would otherwise pass
    silently.
    """
    if old not in df.columns:
        raise ValueError(f"cannot rename {old!r}: the table has no such column")
    if new != old and new in df.columns:
        raise ValueError(f"cannot rename {old!r} to {new!r}: that name is taken")
    return df.withColumnsRenamed({old: new})


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the named columns in the given order."""
    return df.select(*columns)


def clean(df: DataFrame, columns: Sequence[str] = CONTENT, most_rows: int | None = None) -> DataFrame:
    """The cleaning job's transformation: keep ``columns``, drop repeats, drop incomplete rows.

    Repeats are removed first, as the job specifies; the result is the same set
    as filtering first, and Catalyst pushes the filter below the shuffle.
    ``most_rows`` is that of ``equal_rows_together``.
    """
    kept = df.select(*columns)
    return drop_nulls(drop_duplicates(kept, most_rows=most_rows))


def counted_rows(df: DataFrame, columns: Sequence[str] = CONTENT, most_rows: int | None = None) -> DataFrame:
    """Each distinct row of ``columns`` with ``copies``, the number of rows equal to it.

    Null groups with null and NaN with NaN, as deduplication does. ``most_rows`` is that of
    ``equal_rows_together``.
    """
    return equal_rows_together(df, columns, most_rows).groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


def report_of(counted: DataFrame, columns: Sequence[str] = CONTENT) -> DataFrame:
    """raw_rows, distinct_rows and complete_rows from the rows of ``counted_rows``."""
    return counted.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(all_present(counted, columns)).alias("complete_rows"),
    )


def cleaning_report(df: DataFrame, columns: Sequence[str] = CONTENT, most_rows: int | None = None) -> DataFrame:
    """Raw, distinct and complete row counts, judged on ``columns``, in one scan.

    ``most_rows`` is that of ``equal_rows_together``.
    """
    return report_of(counted_rows(df, columns, most_rows), columns)
