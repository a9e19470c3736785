"""Group documents whose word-shingle sets have a high Jaccard similarity; exact.

Shingles have one global order, from rare to frequent (see shingle_order).

1. Documents with equal sets are one node. Each node lists its rarest shingles, as many
   as it can lack in a partner and one more: similar sets share one of these. Shingles
   held by no other node are counted but not listed, so a text without close relatives
   lists nothing.
2. Within each list entry's bucket, nodes are paired with the bucket's most ordinary node.
   Pairs that pass bounds on size, single shingles and parities are compared exactly: the order
   is cut into fragments, overlaps are counted per fragment and summed per pair.
3. Links give components. Nodes of a bucket that are still in different components are
   compared with a few more of its ordinary nodes. Only pairs that are apart even then are
   all compared, so large groups of near copies cost no comparison of all pairs, and no
   link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odometer.llm.components import components
from odometer.llm.exchange import shared_hashes
from odometer.llm.hash_filters import hash_filter, maybe_in
from odometer.llm.shingle_order import LATE, first_shingles, is_late, listed
from odometer.llm.texts import Words, byte_slices, distinct, mixed, shingles, words
from odometer.workspace import run_folder, table_path

#: Parts of the global order whose overlaps are counted separately.
FRAGMENTS = 4
FILTER_BITS = 26
#: Buckets whose centres are sent to every task, the fullest first.
FULL_BUCKETS = 10_000
#: Nodes of a bucket that the others are compared with before all open pairs are.
CENTRES = 16
#: A node's bucket entries carry its list if it is no longer than this.
CARRIED = 32
SETS = "doc_id long, text_hash long, node long, n_shingles long, n_early long, parities array<long>"
NODES = "node long, n_shingles long, single long, listed array<long>, parities array<long>"


@dataclass(frozen=True)
class Similarity:
    """Sets are similar if 100 * intersection >= percent * union, over shingles of ``width`` words.

    ``parity_words`` (a power of 2) is the number of 64-bit words of a set's parities: more
    rule out more pairs before they are compared, but take more memory.
    """

    width: int
    percent: int
    parity_words: int = 16


def set_hashes(found: Words) -> np.ndarray:
    """A hash of each text's set that does not depend on order; 0 for an empty set."""
    counts, out = np.diff(found.bounds), np.zeros(len(found.bounds) - 1, np.uint64)
    some = counts > 0
    if some.any():
        out[some] = mixed(np.add.reduceat(mixed(found.hashes ^ np.uint64(0xA5A5A5A5)), found.bounds[:-1][some]) + counts[some].astype(np.uint64))
    return out


def parities(hashes: np.ndarray, parity_words: int) -> np.ndarray:
    """For each of 64 * parity_words fragments, whether it holds an odd number of the set's shingles.

    Two sets differ in at least as many shingles as in parities.
    """
    odd = np.bincount((hashes & np.uint64(64 * parity_words - 1)).astype(np.int64), minlength=64 * parity_words) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def document_sets(texts: DataFrame, how: Similarity, path: str) -> DataFrame:
    """Write a row per document: its set's hash, size, shingles in the counted half, and parities."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch):
                found = distinct(shingles(words(part.column("text")), how.width))
                early = np.diff(np.concatenate(([0], np.cumsum(found.hashes & np.uint64(LATE) == 0)))[found.bounds])
                odd = [parities(found.hashes[a:b], how.parity_words) for a, b in zip(found.bounds, found.bounds[1:])]
                yield pa.record_batch([part.column("doc_id"), part.column("text_hash"), pa.array(set_hashes(found).view(np.int64)), pa.array(np.diff(found.bounds)), pa.array(early), pa.array(odd, pa.list_(pa.int64()))], ["doc_id", "text_hash", "node", "n_shingles", "n_early", "parities"])

    texts.mapInArrow(read, SETS).write.parquet(path)
    return texts.sparkSession.read.schema(SETS).parquet(path)


def listing_nodes(texts: DataFrame, sets: DataFrame, how: Similarity, path: str) -> DataFrame:
    """Write the nodes that list shingles: their size, shingles of no other node, and the rarest shared ones."""

    def sent(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        found = distinct(shingles(words(part.column("text")), how.width))
        nodes = set_hashes(found).view(np.int64)
        hashes, owner = first_shingles(found, how.percent)
        once = np.zeros(len(nodes), bool)
        once[np.unique(nodes, return_index=True)[1]] = True  # copies within a slice send once
        return hashes[once[owner]], nodes[owner[once[owner]]]

    spark = texts.sparkSession
    size = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = shared_hashes(texts.select("text"), sent, 4 * size, once_per_key=True).withColumnRenamed("key", "node")
    shared = shared.groupBy("node").agg(F.collect_list(F.struct("hash", "n")).alias("shared"))
    about = sets.groupBy("node").agg(*(F.first(x).alias(x) for x in ("n_shingles", "n_early", "parities")))
    single = F.col("n_early") - F.size(F.filter("shared", lambda s: ~is_late(s["hash"])))
    nodes = about.join(shared, "node").select("node", "n_shingles", single.alias("single"), listed(F.col("shared"), F.col("n_shingles"), F.col("n_early"), how.percent).alias("listed"), "parities")
    nodes.where(F.size("listed") > 0).write.parquet(path)
    return spark.read.schema(NODES).parquet(path)


def could_link(a: str, b: str, how: Similarity) -> Column:
    """Whether two sets can overlap enough, by their sizes, single shingles and parities."""
    of = lambda x, name: F.col(f"{x}.{name}")
    both = of(a, "n_shingles") + of(b, "n_shingles")
    odd = reduce(lambda x, y: x + y, (F.bit_count(of(a, f"parity{i}").bitwiseXOR(of(b, f"parity{i}"))) for i in range(how.parity_words)))
    apart = F.greatest(odd, of(a, "single") + of(b, "single"))
    return (both - apart) * (100 + how.percent) >= both * 2 * how.percent


def segments(texts: DataFrame, sets: DataFrame, nodes: DataFrame, how: Similarity, path: str) -> DataFrame:
    """Write the shingles of the given nodes, a row per node and fragment, from one text of each.

    A task reads each text once, however many copies it meets, so a text that is much of
    the corpus sends a row per task and fragment to the shuffle, not one per copy.
    """
    chosen = sets.groupBy("node").agg(F.min("text_hash").alias("text_hash")).join(nodes, "node", "left_semi")
    bitmap = texts.sparkSession.sparkContext.broadcast(hash_filter(chosen, "text_hash", FILTER_BITS))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = np.zeros(0, np.int64)
        for batch in batches:
            hashes, rows = np.unique(batch.column("text_hash").to_numpy(), return_index=True)
            wanted = maybe_in(bitmap.value, hashes.view(np.uint64)) & ~np.isin(hashes, done)
            done = np.concatenate((done, hashes[wanted]))
            for part in byte_slices(batch.take(pa.array(rows[wanted]))):
                found = distinct(shingles(words(part.column("text")), how.width))
                hashes = found.hashes.view(np.int64)
                for node, a, b in zip(set_hashes(found).view(np.int64), found.bounds, found.bounds[1:]):
                    fragment = (found.hashes[a:b] >> np.uint64(65 - FRAGMENTS.bit_length())).astype(np.int32)
                    cuts = a + np.searchsorted(fragment, np.arange(FRAGMENTS + 1))
                    yield pa.record_batch([pa.array(np.full(FRAGMENTS, node)), pa.array(np.arange(FRAGMENTS, dtype=np.int32)), pa.array([hashes[x:y] for x, y in zip(cuts, cuts[1:])], pa.list_(pa.int64()))], ["node", "fragment", "grams"])

    schema = "node long, fragment int, grams array<long>"
    once = texts.select("text_hash", "text").mapInArrow(read, schema).join(nodes, "node", "left_semi")
    once.groupBy("node", "fragment").agg(F.first("grams").alias("grams")).write.parquet(path)
    return texts.sparkSession.read.schema(schema).parquet(path)


def linked(pairs: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b and their summed size ``both``) whose exact overlap suffices."""
    left = parts.select(F.col("node").alias("a"), "fragment", F.col("grams").alias("grams_a"))
    right = parts.select(F.col("node").alias("b"), "fragment", F.col("grams").alias("grams_b"))
    partial = pairs.join(left, "a").join(right, ["b", "fragment"]).select("a", "b", "both", F.size(F.array_intersect("grams_a", "grams_b")).alias("overlap"))
    return partial.groupBy("a", "b", "both").agg(F.sum("overlap").alias("overlap")).where(F.col("overlap") * (100 + percent) >= F.col("both") * percent).select("a", "b")


def similar_groups(df: DataFrame, how: Similarity, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """A row per document: doc_id, n_shingles (its set's size) and component_id, the smallest id reachable by links.

    A text with fewer words than a shingle has its whole word sequence as one; null texts
    and texts without words have empty sets, link with nothing and stand alone. Null ids
    never name a component unless all of its ids are null. Repeated rows are copies like
    any other. Sets are told apart by 64-bit hashes.
    """
    spark = df.sparkSession
    texts = df.select(F.col(id_column).cast("long").alias("doc_id"), F.xxhash64(text_column).alias("text_hash"), F.col(text_column).alias("text"))
    sets = document_sets(texts, how, run_folder(spark, "jaccard-sets"))

    about = ["node", "n_shingles", "single", *(f"parity{i}" for i in range(how.parity_words))]
    nodes = listing_nodes(texts, sets, how, run_folder(spark, "jaccard-nodes"))
    members = nodes.select("*", *(F.col("parities")[i].alias(f"parity{i}") for i in range(how.parity_words))).select(F.explode("listed").alias("gram"), F.when(F.size("listed") <= CARRIED, F.col("listed")).alias("listed"), *about)
    centre = F.min(F.struct(F.col("single") / F.col("n_shingles"), *about)).alias("hub")
    hubs = members.groupBy("gram").agg(centre, F.count("*").alias("n")).where("n > 1")
    path = run_folder(spark, "jaccard-hubs")
    hubs.write.parquet(path)
    hubs = spark.read.parquet(path)
    full = F.broadcast(spark.read.parquet(path).orderBy(F.desc("n"), "gram").limit(FULL_BUCKETS).drop("n"))
    path = run_folder(spark, "jaccard-buckets")
    others = members.join(full.select("gram"), "gram", "left_anti").join(hubs.drop("n"), "gram")
    members.join(full, "gram").union(others).write.parquet(path)
    buckets = spark.read.parquet(path)

    both = F.col("x.n_shingles") + F.col("y.n_shingles")
    stars = buckets.select(F.struct(*about).alias("x"), F.col("hub").alias("y")).where(F.col("x.node") != F.col("y.node"))
    pairs = stars.where(could_link("x", "y", how)).select(F.col("y.node").alias("a"), F.col("x.node").alias("b"), both.alias("both")).distinct()
    parts = segments(texts, sets, buckets.select("node").distinct(), how, run_folder(spark, "jaccard-segments"))
    path = run_folder(spark, "jaccard-links")
    linked(pairs, parts, how.percent).write.parquet(path)
    links = spark.read.schema("a long, b long").parquet(path)

    groups = components(links)
    node = F.struct(*about, "component")

    def with_centres(apart: DataFrame) -> DataFrame:
        central = F.min(F.struct(F.col("single") / F.col("n_shingles"), node.alias("node"))).alias("central")
        centres = apart.groupBy("gram", F.pmod(F.xxhash64("node"), F.lit(CENTRES))).agg(central).select("gram", F.col("central.node").alias("y"))
        return apart.select("gram", node.alias("x")).join(centres, "gram").where((F.col("x.component") != F.col("y.component")) & could_link("x", "y", how))

    def with_each_other(apart: DataFrame) -> DataFrame:
        # Nodes with short lists meet in the first bucket that they share, not in each.
        first = F.coalesce(F.array_min(F.array_intersect("x.listed", "y.listed")) == F.col("x.gram"), F.lit(True))
        other = (F.col("x.gram") == F.col("y.gram")) & (F.col("x.component") < F.col("y.component")) & could_link("x", "y", how) & first
        return apart.alias("x").join(apart.alias("y"), other)

    for open_pairs in (with_centres, with_each_other):
        labelled = buckets.drop("hub").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
        mixed_grams = labelled.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("gram")
        path = run_folder(spark, "jaccard-open")
        labelled.join(mixed_grams, "gram", "left_semi").write.parquet(path)
        ends = F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")
        rest = open_pairs(spark.read.parquet(path)).select(*ends, both.alias("both")).distinct()
        path = run_folder(spark, "jaccard-links")
        linked(rest, parts, how.percent).write.parquet(path)
        more = spark.read.schema("a long, b long").parquet(path)
        if not more.isEmpty():
            links = links.union(more)
            groups = components(links)

    # The smallest document of each node, then of each component, then back the same way.
    owned = sets.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    grouped = owned.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = grouped.groupBy("component").agg(F.min("first").alias("component_id"), F.sum("copies").alias("documents")).where("documents > 1")
    named = grouped.join(least, "component").select("node", "component_id")
    return sets.select("doc_id", "node", "n_shingles").join(named, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose four-word shingles have a Jaccard similarity of 0.85 or more."""
    return similar_groups(spark.read.parquet(table_path(folder, "documents")), Similarity(width=4, percent=85))
