"""Order revenue model: how well do an order's line statistics predict its revenue?

Builds one row per order that has lines, cleans it, splits it by a hash of the
order key, fits the same four-stage ridge pipeline as the MPG model and
reports test error.

Plan shape: lineitem is aggregated per order *before* the join (a partial
aggregate shrinks it map-side), so only the per-order line statistics and the
orders table are shuffled, both on the order key; the join and the
deduplication that follows reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odometer.operators.cleaning import clean
from odometer.operators.evaluation import split_report
from odometer.operators.model import fit_pipeline
from odometer.operators.splitting import hash_split, train_rows
from odometer.plans.ridge_sql import hash_side_sql, ridge_report_sql
from odometer.sources.tables import read_table, write_and_reread
from odometer.workspace import run_folder

ORDER_LABEL = "revenue_k"
ORDER_FEATURES = ["order_year", "n_lines", "total_qty", "max_qty", "max_discount", "max_tax"]
ORDER_CATEGORY = "o_orderpriority"
ORDER_COLUMNS = ["o_orderkey", ORDER_CATEGORY, *ORDER_FEATURES, ORDER_LABEL]


def order_features(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """One row per order with at least one line: its line statistics and revenue in thousands.

    revenue_k sums each line's price in whole cents (exact integer sums), then
    divides by 100,000.
    """
    lines = lineitem.groupBy("l_orderkey").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("l_quantity").alias("total_qty"),
        F.max("l_quantity").alias("max_qty"),
        F.abs(F.max("l_discount")).alias("max_discount"),
        F.abs(F.max("l_tax")).alias("max_tax"),
        F.sum(F.round(F.col("l_extendedprice") * 100).cast("bigint")).alias("_cents"),
    )
    return orders.join(lines, orders.o_orderkey == lines.l_orderkey, "inner").select(
        "o_orderkey",
        ORDER_CATEGORY,
        F.year("o_orderdate").cast("int").alias("order_year"),
        "n_lines",
        "total_qty",
        "max_qty",
        "max_discount",
        "max_tax",
        (F.col("_cents").cast("double") / 100000).alias(ORDER_LABEL),
    )


def order_revenue_model(spark: SparkSession, folder: str) -> DataFrame:
    """n_train, n_test, mse, mae, r2 and intercept of the order revenue model on its hash split."""
    run = run_folder(spark, "order_revenue_model")
    orders = read_table(spark, folder, "orders").select("o_orderkey", ORDER_CATEGORY, "o_orderdate")
    lineitem = read_table(spark, folder, "lineitem").select(
        "l_orderkey", "l_quantity", "l_discount", "l_tax", "l_extendedprice"
    )
    # The features have at most one row per order.
    rows = clean(order_features(orders, lineitem), ORDER_COLUMNS, most_rows=orders.count())
    split = write_and_reread(hash_split(rows, ["o_orderkey"]), f"{run}/split")
    model = fit_pipeline(
        train_rows(split), label=ORDER_LABEL, features=ORDER_FEATURES, category=ORDER_CATEGORY
    )
    return split_report(split, model, ORDER_LABEL)


# Expected results as SQL (DuckDB dialect): the per-order rows, their cleaning, and the
# model report on the hash split, computed declaratively.
ORDER_ROWS_SQL = """
SELECT DISTINCT * FROM (
  SELECT o_orderkey, o_orderpriority, CAST(YEAR(o_orderdate) AS INT) AS order_year,
         COUNT(*) AS n_lines, SUM(l_quantity) AS total_qty, MAX(l_quantity) AS max_qty,
         ABS(MAX(l_discount)) AS max_discount, ABS(MAX(l_tax)) AS max_tax,
         CAST(SUM(CAST(ROUND(l_extendedprice * 100) AS BIGINT)) AS DOUBLE) / 100000 AS revenue_k
  FROM orders JOIN lineitem ON l_orderkey = o_orderkey
  GROUP BY o_orderkey, o_orderpriority, o_orderdate
) WHERE o_orderpriority IS NOT NULL AND order_year IS NOT NULL AND total_qty IS NOT NULL AND NOT isnan(total_qty)
    AND max_qty IS NOT NULL AND NOT isnan(max_qty) AND max_discount IS NOT NULL AND NOT isnan(max_discount)
    AND max_tax IS NOT NULL AND NOT isnan(max_tax) AND revenue_k IS NOT NULL AND NOT isnan(revenue_k)
"""

ORDER_REVENUE_REPORT_SQL = ridge_report_sql(ORDER_ROWS_SQL, ORDER_LABEL, ORDER_FEATURES, hash_side_sql(["o_orderkey"]))
