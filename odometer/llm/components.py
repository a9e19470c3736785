"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odometer.workspace import run_folder


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the component's smallest node) for every node of an edge (longs ``a``, ``b``).

    Every round each node takes the smallest label of its neighbours and then that label's
    own label, so labels travel in growing steps. Rounds are written, which keeps plans
    short and survives lost executors. Nulls in an edge are left out.
    """
    spark = edges.sparkSession
    schema = "node long, component long, changed boolean"

    def written(df: DataFrame, name: str, columns: str) -> DataFrame:
        path = run_folder(spark, name)
        df.write.parquet(path)
        return spark.read.schema(columns).parquet(path)

    links = edges.where("a != b").select("a", "b")
    links = written(links.union(links.select("b", "a")).distinct(), "component-links", "a long, b long")
    labels = written(links.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")).withColumn("changed", F.lit(True)), "component-labels", schema)
    while not labels.where("changed").isEmpty():
        known = labels.select("node", "component")
        near = links.join(known, links.b == known.node).groupBy("a").agg(F.min("component").alias("near"))
        closer = known.join(near, known.node == near.a).select("node", F.col("component").alias("before"), F.least("component", "near").alias("label"))
        further = known.select(F.col("node").alias("label"), F.col("component").alias("next"))
        labels = written(closer.join(further, "label").select("node", F.col("next").alias("component"), (F.col("next") < F.col("before")).alias("changed")), "component-labels", schema)
    return labels.select("node", "component")
