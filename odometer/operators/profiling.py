"""Profiling: counts, groups, ranked reports, column statistics and audits.

Groupings use Spark's partial (map-side) aggregation, so a hot key - one car
model or one Origin holding a large share of all rows - is collapsed to one
row per map task before the shuffle. Ranked reports that keep only the top k
rows use ``orderBy().limit(k)``, which Spark runs as a per-partition top-k
followed by a k-row merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odometer.functions.values import all_present, is_missing, missing_columns
from odometer.operators.cleaning import counted_rows


def row_count(df: DataFrame) -> DataFrame:
    """One row with n_rows, the number of rows including nulls and repeats."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))


def group_count(df: DataFrame, key: str) -> DataFrame:
    """Rows per exact value of ``key``; null is a group of its own."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("count"))


def _ranked(df: DataFrame, order: Sequence[Column], k: int | None) -> DataFrame:
    """Number rows from 1 in ``order``.

    With ``k`` the frame is first cut to its top k rows by a distributed top-k,
    so the numbering window sees at most k rows.
    """
    if k is not None:
        df = df.orderBy(*order).limit(k)
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def sort_by_count(groups: DataFrame, key: str) -> DataFrame:
    """Groups of ``group_count`` ranked by ascending count, then key (nulls first).

    The input holds one row per distinct category value - the same set a
    string indexer must hold on the driver - so numbering it in one window
    is bounded by the category count, not by the table size.
    """
    order = [F.col("count").asc(), F.col(key).asc_nulls_first()]
    return _ranked(groups, order, None).select(F.col("rank").cast("int"), key, "count")


def rank_categories(groups: DataFrame, key: str) -> DataFrame:
    """Category counts ranked by descending count, ties by key: the string indexer's numbering plus one.

    Like ``sort_by_count``, the input has one row per category value.
    """
    order = [F.col("count").desc(), F.col(key).asc_nulls_first()]
    return _ranked(groups, order, None)


def preview_rows(df: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows in ascending order of every column, numbered from 1."""
    order = [F.col(c).asc_nulls_first() for c in df.columns]
    return _ranked(df, order, n).select(F.col("rank").cast("int"), *df.columns)


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per numeric column: n_rows, n_null, n_nan and, over valid values, n_distinct, min, max, mean, stddev_samp.

    The columns are unpivoted into (column_name, value) pairs and grouped by
    column name. With a single distinct aggregate Spark plans the exact
    distinct count as a two-step aggregation keyed on (column_name, value),
    so no task ever holds a column's values.
    """
    pairs = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(c).cast("double").alias("value"),
                        is_missing(df, c).alias("missing"),
                    )
                    for c in columns
                ]
            )
        ).alias("p")
    ).select("p.*")
    valid = F.when(~F.col("missing"), F.col("value"))
    return pairs.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.count_if(F.isnan("value")).alias("n_nan"),
        F.count_distinct(valid).alias("n_distinct"),
        F.min(valid).alias("min_value"),
        F.max(valid).alias("max_value"),
        F.avg(valid).alias("mean"),
        F.stddev_samp(valid).alias("stddev_samp"),
    )


def duplicate_row_groups(df: DataFrame) -> DataFrame:
    """Distinct rows that occur at least twice, with ``copies`` = their number of occurrences."""
    return counted_rows(df, df.columns).filter(F.col("copies") >= 2)


def dropped_rows_quarantine(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every row with a null or NaN among ``columns``, plus ``null_columns`` naming them."""
    return df.filter(~all_present(df, columns)).withColumn("null_columns", missing_columns(df, columns))


def top_counts(df: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` most frequent non-null values of ``key`` with n_rows and their share of all rows.

    share divides by every row of ``df``, nulls included. Counting
    these reads no column.
    """
    groups = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    top = (
        groups.filter(F.col(key).isNotNull())
        .orderBy(F.col("n_rows").desc(), F.col(key).asc())
        .limit(k)
        .withColumn("_total", F.lit(None).cast("bigint"))
    )
    total = df.agg(F.count(F.lit(1)).alias("_total")).select(
        F.lit(None).cast(df.schema[key].dataType).alias(key), F.lit(None).cast("bigint").alias("n_rows"), "_total"
    )
    # k top rows plus one total row: the window below spans k + 1 rows at most.
    both = top.unionByName(total).withColumn("_total", F.max("_total").over(Window.partitionBy()))
    ranked = _ranked(both.filter(F.col("n_rows").isNotNull()), [F.col("n_rows").desc(), F.col(key).asc()], None)
    return ranked.select(
        F.col("rank").cast("int"), key, "n_rows", (F.col("n_rows") / F.col("_total")).alias("share")
    )


def top_means(df: DataFrame, key: str, value: str, min_rows: int, k: int) -> DataFrame:
    """The ``k`` values of ``key`` with the highest mean ``value`` among groups of at least ``min_rows`` rows."""
    groups = (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.avg(value).alias("avg_value"))
        .filter(F.col("n_rows") >= min_rows)
    )
    ranked = _ranked(groups, [F.col("avg_value").desc(), F.col(key).asc()], k)
    return ranked.select(F.col("rank").cast("int"), key, "n_rows", "avg_value")


def summary_by(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group of ``keys``: n_rows and mean, min and max of ``value``."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(value).alias("avg_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )


def approx_quantiles(df: DataFrame, columns: Sequence[str], quantiles: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of each column: rows (column_name, q, value).

    One aggregation with ``percentile_approx`` per column: each keeps a
    bounded summary (rank error at most n / accuracy) and merges across
    partitions, so memory does not grow with the table.
    """
    aggs = [F.percentile_approx(F.col(c).cast("double"), list(quantiles), accuracy).alias(f"_q{i}") for i, c in enumerate(columns)]
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.lit(float(q)).alias("q"), F.col(f"_q{i}")[j].alias("value"))
        for i, c in enumerate(columns)
        for j, q in enumerate(quantiles)
    ]
    return df.agg(*aggs).select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def approx_distinct(df: DataFrame, key: str, value: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct ``value`` per ``key`` from an HLL sketch (rows: key, n_distinct).

    The sketch has a fixed size (2^lg_config_k registers) per group and merges
    across partitions. At lg_config_k 14 the relative standard error is under
    1%, and small counts are kept in the sketch's exact list mode.
    """
    return df.groupBy(key).agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), lg_config_k)).alias("n_distinct"))


def correlation_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of columns (col_a, col_b, corr).

    One aggregation computes each unordered pair once; the diagonal is 1.0 and
    a constant column gives null.
    """
    aggs = [F.stddev_pop(F.col(c).cast("double")).alias(f"_sd{i}") for i, c in enumerate(columns)]
    for i, a in enumerate(columns):
        for j in range(i + 1, len(columns)):
            aggs.append(F.corr(F.col(a).cast("double"), F.col(columns[j]).cast("double")).alias(f"_c{i}_{j}"))
    rows = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            live = (F.col(f"_sd{i}") > 0) & (F.col(f"_sd{j}") > 0)
            if i == j:
                value = F.lit(1.0)
            else:
                value = F.col(f"_c{min(i, j)}_{max(i, j)}")
            rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.when(live, value).alias("corr")))
    return df.agg(*aggs).select(F.explode(F.array(*rows)).alias("r")).select("r.*")
