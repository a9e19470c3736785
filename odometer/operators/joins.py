"""Joins that Spark has no operator for, and joins with tables of one row per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Groups that are sent to every task; more are joined by a shuffle.
FEW = 100_000
_MICROS_PER_DAY = 86_400_000_000


def join_groups(rows: DataFrame, groups: DataFrame, on: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Join rows with one row per group. Few groups are broadcast, so rows of a large group stay where they are."""
    return rows.join(F.broadcast(groups) if groups.limit(FEW + 1).count() <= FEW else groups, on, how)


def as_of_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str) -> DataFrame:
    """Each left row with the newest right row of its key whose time is not after the left row's.

    Adds the right columns but for the key; they are null where there is no such row. Of
    right rows equal in key and time any one counts. Null keys and times match nothing.

    Rows meet by key and UTC day, so a key with very many rows is spread over its days. The
    newest right row of earlier days comes from a table with one row per key and day.
    """
    added = [c for c in right.columns if c != key]
    day = lambda time: F.floor(F.unix_micros(F.col(time)) / _MICROS_PER_DAY).alias("__day")
    known = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(key, day(right_time), F.col(right_time).alias("__time"), F.struct(*added).alias("__right"))
    asked = left.select(key, day(left_time), F.col(left_time).alias("__time"), F.struct(*left.columns).alias("__left"))

    here = Window.partitionBy(key, "__day").orderBy("__time", F.col("__left").isNotNull())
    newest = F.last("__right", ignorenulls=True)
    same_day = known.unionByName(asked, allowMissingColumns=True).withColumn("__here", newest.over(here)).where(F.col("__left").isNotNull())

    days = known.groupBy(key, "__day").agg(F.max_by("__right", "__time").alias("__right"))
    days = days.unionByName(asked.select(key, "__day").distinct(), allowMissingColumns=True)
    earlier = days.withColumn("__before", newest.over(Window.partitionBy(key).orderBy("__day").rangeBetween(Window.unboundedPreceding, -1)))
    earlier = earlier.groupBy(key, "__day").agg(F.first("__before", ignorenulls=True).alias("__before"))
    found = same_day.where(F.col("__here").isNotNull() | F.col(key).isNull() | F.col("__day").isNull()).select("__left", "__here")
    open_rows = same_day.where(F.col("__here").isNull()).join(earlier, [key, "__day"]).select("__left", F.col("__before").alias("__here"))
    return found.union(open_rows).select("__left.*", *[F.col(f"__here.{c}").alias(c) for c in added])


def kth_smallest(df: DataFrame, by: str, value: str, share: float, rank: Column) -> DataFrame:
    """Per group the exact value at a rank: ``by``, ``n`` (values of the group) and ``value``; null beyond the last.

    ``rank`` is an expression over ``n`` that stays near ``share`` * n; equal values count
    each. Large groups are narrowed by approximate quantiles first, so that only values
    close to the rank are sorted.
    """
    near = [max(share - 0.002, 0.0), min(share + 0.002, 1.0)]
    ends = df.groupBy(by).agg(F.count(value).alias("n"), F.percentile_approx(value, near, 10_000).alias("__ends"))
    large = F.col("n") > 10_000
    ends = ends.select(by, "n", F.when(large, F.col("__ends")[0]).alias("__low"), F.when(large, F.col("__ends")[1]).alias("__high"))
    inside = F.col(value).isNotNull() & (F.col("__high").isNull() | (F.col(value) <= F.col("__high")))
    kept = F.when(F.col("__low").isNull() | (F.col(value) >= F.col("__low")), F.col(value))  # null: counted, not sorted
    counts = join_groups(df.select(by, value), ends, by).where(inside).groupBy(by, "n", kept.alias("__value")).agg(F.count("*").alias("__count"))
    up_to = F.sum("__count").over(Window.partitionBy(by).orderBy(F.asc_nulls_first("__value")))
    reached = counts.withColumn("__up_to", up_to).where(F.col("__up_to") >= rank)
    found = reached.groupBy(by).agg(F.min("__value").alias(value))
    return ends.select(by, "n").join(found, by, "left")
