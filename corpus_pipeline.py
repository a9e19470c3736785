"""From raw documents to packed training sequences.

Each stage takes (spark, documents, data folder) and returns a DataFrame, which is written
and read back before the next stage. All stages but the last return documents with their
columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odometer.llm.decontamination import find_items
from odometer.llm.jaccard_join import Similarity, similar_groups
from odometer.llm.packing import pack_corpus
from odometer.llm.quality import fit_quality, with_quality
from odometer.workspace import run_folder, table_path


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts (score 0.5 or more)."""
    model = fit_quality(docs, spark.read.parquet(table_path(folder, "labels")))
    return with_quality(docs, model, score_column="__quality").where(F.col("__quality") >= 0.5).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies (five-word shingles, Jaccard 0.8 or more): one of smallest id.

    Rows are told apart by a key of their own, as ids can repeat or be null; null counts as largest.
    """
    path = run_folder(spark, "keyed-documents")
    docs.withColumn("__row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = similar_groups(rows, Similarity(width=5, percent=80, parity_words=8), id_column="__row").select(F.col("doc_id").alias("__row"), "component_id")
    path = run_folder(spark, "near-copies")
    groups.join(rows.select("__row", "doc_id"), "__row").write.parquet(path)
    members = spark.read.parquet(path)
    kept = members.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "__row")).alias("first")).select("first.__row")
    copies = members.join(kept, "__row", "left_anti").select("__row")
    return rows.join(copies, "__row", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark item (80 % or more of its five-word shingles)."""
    found = find_items(docs, spark.read.parquet(table_path(folder, "benchmark"))).select(F.col("text_hash").alias("__text")).distinct()
    return docs.withColumn("__text", F.xxhash64("text")).join(found, "__text", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 1,024 tokens."""
    return pack_corpus(docs)


STAGES = [("quality classifier", good_quality), ("n-gram Jaccard join", one_of_each), ("benchmark decontamination", without_benchmark), ("best-fit packing", packed)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the last stage's rows."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for _, stage in STAGES:
        path = run_folder(spark, "pipeline")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
