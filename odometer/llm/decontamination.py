"""Find benchmark items inside training documents.

Candidates come from MinHash signatures. An item is short and a document may be long, so
items are grouped by size, and for each group documents are cut into overlapping windows
of a fitting length: a contained item always lies whole in one window and makes up a good
part of it. A window and an item that agree in any of ``HASHES`` minima are a candidate
pair, which is then checked on the exact shingles of the whole document.

Documents send only signatures and shingles that pass a bitmap of the benchmark's; the
joins behind it are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odometer.llm.hash_filters import hash_filter, maybe_in
from odometer.llm.texts import Words, byte_slices, distinct, mixed, shingles, words
from odometer.workspace import run_folder, table_path

HASHES = 48
#: A bitmap has this many bits per hash, and 2 ** 30 (128 MiB) at most.
BITS_PER_HASH = 256
_FACTORS = mixed(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def size_group(counts: np.ndarray) -> np.ndarray:
    """Group of an item with so many shingles: group c holds 2 ** c to 2 ** (c + 1) - 1."""
    return np.floor(np.log2(np.maximum(counts, 1))).astype(np.int64)


def minima(found: Words, starts: np.ndarray) -> np.ndarray:
    """Signatures of the runs of shingles that begin at ``starts``: a row per hash function."""
    out = np.empty((HASHES, len(starts)), np.uint64)
    for j, factor in enumerate(_FACTORS):
        out[j] = np.minimum.reduceat(found.hashes * factor, starts)
    return out


def signed(minima: np.ndarray, group: int) -> np.ndarray:
    """Minima as hashes that differ between hash functions and size groups."""
    return mixed(minima ^ (_FACTORS[: len(minima)] + np.uint64(group))[:, None])


def windows(found: Words, group: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start of each block of shingles for one size group, its text, and whether the next block belongs to the same text.

    Blocks are as long as the group's largest item; a window is a block and the next one of its text.
    """
    size, counts = 2 << group, np.diff(found.bounds)
    many = -(-counts // size)
    owner = np.repeat(np.arange(len(counts)), many)
    starts = found.bounds[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many)) * size
    return starts, owner, np.append(owner[1:] == owner[:-1], False)[: len(owner)]


def window_signatures(found: Words, group: int, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of the windows of the texts in ``rows``, and the text of each window."""
    counts = np.diff(found.bounds)[rows]
    ends = np.cumsum(counts)
    at = np.arange(counts.sum()) + np.repeat(found.bounds[rows] - ends + counts, counts)
    chosen = Words(found.hashes[at], np.append(0, ends))
    starts, owner, more = windows(chosen, group)
    low = minima(chosen, starts)
    joined, same = low.copy(), np.flatnonzero(more)
    joined[:, same] = np.minimum(low[:, same], low[:, same + 1])
    return signed(joined, group), rows[owner]


def promising(known: np.ndarray, starts: np.ndarray, more: np.ndarray, least: float) -> np.ndarray:
    """For each window, whether it has ``least`` of the ``known`` shingles or more."""
    held = np.add.reduceat(known, starts, dtype=np.int64) if len(starts) else np.zeros(0, np.int64)
    held[:-1] += np.where(more[:-1], held[1:], 0)
    return held >= least


def item_table(items: DataFrame, width: int, id_column: str, text_column: str) -> DataFrame:
    """A row per item with a shingle: item_key, item_id, size_group, n_shingles, signatures and grams, written once."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = distinct(shingles(words(batch.column("text")), width))
            for i, (a, b) in enumerate(zip(found.bounds, found.bounds[1:])):
                if b > a:
                    group = int(size_group(np.array([b - a]))[0])
                    own = Words(found.hashes[a:b], np.array([0, b - a]))
                    marks = signed(minima(own, np.array([0])), group).ravel()
                    about = [pa.array([group], pa.int32()), pa.array([b - a]), pa.array([marks.view(np.int64)]), pa.array([own.hashes.view(np.int64)])]
                    yield pa.record_batch([batch.column("item_key").slice(i, 1), batch.column("item_id").slice(i, 1), *about], ["item_key", "item_id", "size_group", "n_shingles", "signatures", "grams"])

    path = run_folder(items.sparkSession, "benchmark-items")
    schema = "item_key long, item_id long, size_group int, n_shingles long, signatures array<long>, grams array<long>"
    texts = items.select(F.col(id_column).cast("long").alias("item_id"), F.col(text_column).alias("text")).distinct()
    texts.withColumn("item_key", F.xxhash64("item_id", "text")).mapInArrow(read, schema).write.parquet(path)
    return items.sparkSession.read.schema(schema).parquet(path)


def benchmark_filter(df: DataFrame, column: str) -> np.ndarray:
    """A bitmap of the column's hashes, sized by their number."""
    return hash_filter(df, column, min(max((df.count() * BITS_PER_HASH).bit_length(), 15), 30))


def find_items(df: DataFrame, items: DataFrame, width: int = 5, least: float = 0.8, id_column: str = "doc_id", text_column: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Pairs of a document and an item of which it holds at least the share ``least`` of the distinct shingles.

    Returns doc_id, text_hash (xxhash64 of the document's text), item_id, n_shingles (of
    the item), n_found and containment. Null and empty texts and items pair with nothing.
    An item with fewer words than a shingle matches only a document of just these words.
    Repeated documents and items each give their pairs, equal rows only once. Other columns
    are ignored.
    """
    spark = df.sparkSession
    table = item_table(items, width, item_id, item_text)
    groups = sorted(r.size_group for r in table.select("size_group").distinct().collect())  # 40 at most
    marks = table.select("item_key", "n_shingles", F.explode("signatures").alias("signature"))
    grams = table.select(F.explode("grams").alias("gram"))
    maps = spark.sparkContext.broadcast((benchmark_filter(marks, "signature"), benchmark_filter(grams, "gram")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_marks, known_grams = maps.value
        for batch in batches:
            for part in byte_slices(batch):
                found = shingles(words(part.column("text")), width)
                known = maybe_in(known_grams, found.hashes)
                near: dict[int, list[np.ndarray]] = {}
                for group in groups:
                    starts, owner, more = windows(found, group)
                    full = promising(known, starts, more, least * (1 << group) / 2)  # an item may be torn in two
                    rows = np.unique(owner[full])
                    if not len(rows):
                        continue
                    full = full[np.isin(owner, rows)]
                    signatures, owner = window_signatures(found, group, rows)
                    for j in range(HASHES):
                        for i in np.flatnonzero(full & maybe_in(known_marks, signatures[j])):
                            near.setdefault(int(owner[i]), []).append(signatures[j, i])
                if near:
                    rows = sorted(near)
                    spans = [slice(found.bounds[i], found.bounds[i + 1]) for i in rows]
                    lists = ([np.unique(np.array(near[i], np.uint64)).view(np.int64) for i in rows], [np.unique(found.hashes[x][known[x]]).view(np.int64) for x in spans])
                    picked = part.take(pa.array(rows))
                    yield pa.record_batch([picked.column("doc_id"), picked.column("text_hash"), *(pa.array(x, pa.list_(pa.int64())) for x in lists)], ["doc_id", "text_hash", "signatures", "held"])

    path = run_folder(spark, "benchmark-windows")
    schema = "doc_id long, text_hash long, signatures array<long>, held array<long>"
    texts = df.select(F.col(id_column).cast("long").alias("doc_id"), F.xxhash64(text_column).alias("text_hash"), F.col(text_column).alias("text"))
    texts.mapInArrow(read, schema).write.parquet(path)
    near = spark.read.schema(schema).parquet(path).dropDuplicates(["doc_id", "text_hash"])
    enough = F.size("held") >= least * F.col("n_shingles")
    pairs = near.select("doc_id", "text_hash", "held", F.explode("signatures").alias("signature")).join(marks, "signature").where(enough)
    pairs = pairs.groupBy("doc_id", "text_hash", "item_key").agg(F.first("held").alias("held"))
    found = F.size(F.array_intersect("held", "grams")).cast("long")
    checked = pairs.join(table.select("item_key", "item_id", "n_shingles", "grams"), "item_key").withColumn("n_found", found)
    columns = ["doc_id", "text_hash", "item_id", "n_shingles", "n_found"]
    return checked.select(*columns, (F.col("n_found") / F.col("n_shingles")).alias("containment")).where(F.col("containment") >= least).distinct()


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds 80 % or more of a benchmark item's five-word shingles, with the item."""
    docs, benchmark = (spark.read.parquet(table_path(folder, x)) for x in ("documents", "benchmark"))
    return find_items(docs, benchmark).drop("text_hash")
