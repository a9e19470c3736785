"""Training/test splits: seeded random and repeatable by key hash.

Both add a boolean ``is_train`` column instead of returning two DataFrames, so
one written table holds the whole split and every later stage reads the same
assignment.

The random split draws each row's uniform number from a 64-bit hash of the
seed and all of the row's values. Rows are decided independently with the
given probability, yet the draw depends on nothing but the row: the same
table gives the same split under any partitioning or file layout, and a task
recomputed after an executor loss repeats its draws exactly. (``rand(seed)``
and ``randomSplit`` depend on partition layout and row order, which a shuffle
does not keep.) Distinct rows get independent draws; equal rows share one.

The hash split follows a documented key (MD5 of ``seed|k1|k2...``), so other
engines can reproduce it, and rows with equal key columns share a side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odometer.functions.values import hashable

_BUCKETS = 10_000


_UNIT_BITS = 53


def row_uniform(df: DataFrame, seed: int) -> Column:
    """A number in [0, 1) from the seeded 64-bit xxHash of the row's values."""
    values = [hashable(df, c) for c in df.columns]
    bits = F.xxhash64(F.lit(int(seed)), *values).bitwiseAND(F.lit((1 << _UNIT_BITS) - 1))
    return bits.cast("double") / F.lit(float(1 << _UNIT_BITS))


def random_split(df: DataFrame, fraction: float = 0.7, seed: int = 42) -> DataFrame:
    """Add ``is_train``: true with probability ``fraction``, drawn per row from the seeded row hash."""
    return df.withColumn("is_train", row_uniform(df, seed) < F.lit(float(fraction)))


def hash_bucket(key: Column) -> Column:
    """First 8 hex digits of the MD5 of ``key``'s UTF-8 bytes, as an unsigned integer."""
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")


def hash_key(seed: int | str, columns: Sequence[str]) -> Column:
    """``seed|v1|v2|...`` with each column written as text; nulls are skipped."""
    return F.concat_ws("|", F.lit(str(seed)), *[F.col(c).cast("string") for c in columns])


def hash_split(df: DataFrame, key_columns: Sequence[str], fraction: float = 0.7, seed: int = 42) -> DataFrame:
    """Add ``is_train`` from the MD5 bucket of the seeded key: training when bucket mod 10000 < fraction * 10000.

    Rows with equal key columns always fall on the same side, on any engine
    and any partitioning. Key columns should be integers or strings, whose
    text form is the same everywhere.
    """
    bucket = hash_bucket(hash_key(seed, key_columns))
    return df.withColumn("is_train", (bucket % _BUCKETS) < F.lit(int(round(fraction * _BUCKETS))))


def train_rows(split: DataFrame) -> DataFrame:
    """The training side of a split, without the ``is_train`` column."""
    return split.filter(F.col("is_train")).drop("is_train")


def test_rows(split: DataFrame) -> DataFrame:
    """The test side of a split, without the ``is_train`` column."""
    return split.filter(~F.col("is_train")).drop("is_train")


def split_balance(split: DataFrame, key: str) -> DataFrame:
    """Per value of ``key``: n_train, n_test and train_share."""
    return (
        split.groupBy(key)
        .agg(
            F.count_if(F.col("is_train")).alias("n_train"),
            F.count_if(~F.col("is_train")).alias("n_test"),
        )
        .withColumn("train_share", F.col("n_train") / (F.col("n_train") + F.col("n_test")))
    )
