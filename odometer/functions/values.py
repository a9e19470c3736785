"""Value tests and calendar expressions used across the jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

_MICROS_PER_DAY = 86_400_000_000


def is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def is_missing(df: DataFrame, name: str) -> Column:
    """True when the column is null, or NaN for floating-point columns."""
    column = F.col(name)
    if is_floating(df, name):
        return column.isNull() | F.isnan(column)
    return column.isNull()


def hashable(df: DataFrame, name: str) -> Column:
    """The column with -0.0 as 0.0 and every NaN as one NaN, so values that compare equal hash equally."""
    column = F.col(name)
    if is_floating(df, name):
        return F.when(F.isnan(column), F.lit(float("nan"))).otherwise(column + F.lit(0.0))
    return column


def all_present(df: DataFrame, names: Iterable[str]) -> Column:
    """True when none of the columns is null or NaN (the test ``dropna`` applies)."""
    test = F.lit(True)
    for name in names:
        test = test & ~is_missing(df, name)
    return test


def missing_columns(df: DataFrame, names: Iterable[str]) -> Column:
    """The names of the columns that are null or NaN, in the given order, joined by ','."""
    return F.concat_ws(",", *[F.when(is_missing(df, name), F.lit(name)) for name in names])


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")
