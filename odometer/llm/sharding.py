"""Shards of bounded size by extendible hashing, with DataFrame operations only.

Every row gets a 62-bit address: 40 bits of its key's hash, then 22 bits that differ
between rows of one key. A bucket is an address prefix. It starts as the whole table and
splits on the next bit only while it holds more than the byte limit, so bucket sizes
adapt to the data and a growing table splits only the buckets that overflow. Rows of one
key stay together unless they exceed the limit by themselves.

Prefixes are sized on a table of cells (a few per expected shard), in one grouping for
all depths. Cells that are too large themselves are sized again with more bits.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odometer.workspace import run_folder, table_path

KEY_BITS, ROW_BITS = 40, 22
BITS = KEY_BITS + ROW_BITS


def address(keys: list[str]) -> Column:
    """The 62-bit address as a non-negative long. Equal keys, nulls included, share their first 40 bits."""
    key = F.shiftrightunsigned(F.xxhash64(*keys), 64 - KEY_BITS)
    row = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 64 - ROW_BITS)
    return F.shiftleft(key, ROW_BITS).bitwiseOR(row)


def first_bits(of: str, have: int, want: Column) -> Column:
    """The first ``want`` bits of a value of ``have`` bits."""
    return F.call_function("shiftright", F.col(of), (F.lit(have) - want).cast("int"))


def leaves(rows: DataFrame, known: int, bits: int, limit: int) -> DataFrame:
    """Each cell of ``bits`` bits with the depth of its bucket; depth bits + 1 marks a cell too large itself.

    The first ``known`` bits are taken as split already.
    """
    cells = rows.groupBy(F.shiftright("address", BITS - bits).alias("cell")).agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    depths = cells.select("*", F.explode(F.sequence(F.lit(known), F.lit(bits))).alias("depth"))
    parents = depths.withColumn("prefix", first_bits("cell", bits, F.col("depth")))
    full = parents.groupBy("depth", "prefix").agg(F.sum("size").alias("size"), F.sum("n").alias("n")).where((F.col("size") > limit) & (F.col("n") > 1))
    # A full bucket's parents are full too, so a cell's depth is the number of full prefixes above it.
    split = parents.select("cell", "depth", "prefix").join(full.select("depth", "prefix"), ["depth", "prefix"]).groupBy("cell").agg(F.count("*").alias("splits"))
    return cells.join(split, "cell", "left").select("cell", (F.coalesce("splits", F.lit(0)) + known).cast("int").alias("depth"))


def shard(df: DataFrame, keys: list[str], size: Column, limit: int) -> DataFrame:
    """Add ``shard`` (the bucket's bits, '' for an unsplit table) so that every shard's sizes sum to ``limit`` at most.

    ``size`` gives a row's bytes; null counts as 0. Exceptions to the limit: a row larger
    than it is a shard of its own. Null keys and repeated rows are rows like any other. An
    input column named ``shard`` is replaced; helper columns have reserved ``__`` names.
    """
    spark = df.sparkSession
    placed = df.drop("shard").withColumns({"__address": address(keys), "__size": F.coalesce(size.cast("long"), F.lit(0))})
    rows = placed.select(F.col("__address").alias("address"), F.col("__size").alias("size"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    placed = placed.withColumn("__shard", F.lit(None).cast("string"))
    known, bits = 0, max(1, min(KEY_BITS, math.ceil(math.log2(max(total / limit, 1))) + 3))
    while True:
        path = run_folder(spark, "shards")
        leaves(rows, known, bits, limit).write.parquet(path)
        cells = spark.read.schema("cell long, depth int").parquet(path)
        large = F.col("depth") > bits
        more = bits < BITS and not cells.where(large).isEmpty()
        table = (cells.where(~large) if more else cells).select(F.col("cell").alias("__cell"), F.least("depth", F.lit(bits)).alias("__depth"))
        bucket = F.when(F.col("__depth") == 0, "").otherwise(F.lpad(F.bin(first_bits("__address", BITS, F.col("__depth"))), F.col("__depth"), "0"))
        placed = placed.withColumn("__cell", F.shiftright("__address", BITS - bits)).join(table, "__cell", "left")
        placed = placed.withColumn("__shard", F.coalesce("__shard", bucket)).drop("__cell", "__depth")
        if not more:
            return placed.withColumnRenamed("__shard", "shard").drop("__address", "__size")
        rows = rows.withColumn("cell", F.shiftright("address", BITS - bits)).join(cells.where(large).select("cell"), "cell", "left_semi").drop("cell")
        known, bits = bits + 1, min(BITS, bits + 16)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign every document to a training shard of at most 64 MiB of text."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return shard(sized, ["doc_id"], F.col("n_bytes"), 64 << 20)
