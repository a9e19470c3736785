"""How far the values of a table have moved from a baseline, per period and column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def column_drift(rows: DataFrame, baseline: DataFrame, period: Column, columns: Sequence[str]) -> DataFrame:
    """Compare numeric columns of each period of ``rows`` with all of ``baseline``.

    Returns, per period and column: period, feature, n_values, n_missing (null or NaN),
    period_mean, baseline_mean and distance, the greatest difference between the two
    cumulative distributions (Kolmogorov-Smirnov). Means and distance are null where there
    are no values to take them from; rows without a period take no part.

    Rows are first counted per distinct value, so the sorted windows hold a column's
    distinct values, not its rows. Between two neighbouring values of a period only the
    baseline's distribution rises, so the greatest difference lies at one of the period's
    own values or just below it.
    """

    def values(df: DataFrame, period: Column, is_baseline: bool) -> DataFrame:
        wide = df.select(period.alias("period"), *[F.nanvl(F.col(c).cast("double"), F.lit(None)).alias(c) for c in columns])
        return wide.unpivot("period", list(columns), "feature", "value").withColumn("is_baseline", F.lit(is_baseline))

    fresh = values(rows, period, False).where(F.col("period").isNotNull())
    no_period = F.lit(None).cast(fresh.schema["period"].dataType)
    counts = fresh.union(values(baseline, no_period, True)).groupBy("feature", "is_baseline", "period", "value").agg(F.count("*").alias("n"))

    feature, own = Window.partitionBy("feature"), Window.partitionBy("feature", "is_baseline", "period")
    seen = F.when(F.col("value").isNotNull(), F.col("n")).otherwise(F.lit(0).cast(T.LongType()))
    known = F.when(F.col("is_baseline"), seen).otherwise(F.lit(0).cast(T.LongType()))
    placed = counts.select(
        "*",
        seen.alias("seen"),
        F.sum(seen).over(own.orderBy("value")).alias("up_to"),
        F.sum(seen).over(own).alias("all"),
        F.sum(known).over(feature.orderBy("value")).alias("known_up_to"),
        F.sum(known).over(Window.partitionBy("feature", "value")).alias("known_here"),
        F.sum(known).over(feature).alias("known_all"),
        F.sum(known * F.col("value")).over(feature).alias("known_sum"),
    ).where(~F.col("is_baseline"))

    def gap(count: Column, known_count: Column) -> Column:
        return F.abs(F.try_divide(count, F.col("all")) - F.try_divide(known_count, F.col("known_all")))

    at, below = gap(F.col("up_to"), F.col("known_up_to")), gap(F.col("up_to") - F.col("seen"), F.col("known_up_to") - F.col("known_here"))
    return placed.groupBy("period", "feature").agg(
        F.sum("seen").alias("n_values"),
        F.sum(F.col("n") - F.col("seen")).alias("n_missing"),
        F.try_divide(F.sum(F.col("value") * F.col("n")), F.sum("seen")).alias("period_mean"),
        F.try_divide(F.first("known_sum"), F.first("known_all")).alias("baseline_mean"),
        F.max(F.when(F.col("value").isNotNull(), F.greatest(at, below))).alias("distance"),
    )
