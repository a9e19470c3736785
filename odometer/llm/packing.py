"""Pack token sequences of documents into fixed-length training sequences.

1. Every text is encoded once; a row per piece with its length and checksum is written.
2. The histogram of piece lengths (at most one row per length) gives the packing plan:
   patterns of lengths, each repeated some number of times (see patterns).
3. The r-th piece of a length goes to the r-th place that the plan has for that length,
   so pieces find their sequence by a lookup, without meeting the others of the sequence.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from odometer.llm.encoding import encoder
from odometer.llm.patterns import fill
from odometer.llm.texts import byte_slices
from odometer.llm.token_files import with_end
from odometer.workspace import run_folder, table_path

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"
PACKED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
#: Pieces of text whose ids a task keeps. Packing often follows other jobs in the same processes, so it keeps few.
KEPT_PIECES = 400_000


def pieces(df: DataFrame, tokenizer_path: str, end_id: int, capacity: int, id_column: str, text_column: str) -> DataFrame:
    """A row per piece of at most ``capacity`` ids. ``nth`` counts the pieces of equal length within a task."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library, task, seen = encoder(tokenizer_path, KEPT_PIECES), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for part in byte_slices(batch, text_column):
                ids, bounds = with_end(*library.encode(part.column(text_column)), end_id)
                data, sizes = memoryview(ids.astype("<u4").tobytes()), np.diff(bounds)
                many = -(-sizes // capacity)
                owner = np.repeat(np.arange(len(sizes)), many)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many)
                end = sizes[owner] - (many[owner] - 1 - piece) * capacity  # whole pieces count from the document's end
                start = np.maximum(end - capacity, 0)
                length = end - start
                crc = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip((bounds[owner] + start).tolist(), (bounds[owner] + end).tolist())]
                order = np.argsort(length, kind="stable")
                runs = np.searchsorted(length[order], length[order])
                nth = np.empty(len(owner), np.int64)
                nth[order] = np.arange(len(owner)) - runs + seen[length[order]]
                seen += np.bincount(length, minlength=capacity + 1)
                yield pa.record_batch([part.column(id_column).cast(pa.int64()).take(pa.array(owner)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc, pa.int64()), pa.array(np.full(len(owner), task, np.int32)), pa.array(nth)], ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"])

    return df.select(id_column, text_column).mapInArrow(cut, PIECES)


def places(plan: list[tuple[tuple[int, ...], int]]) -> dict[int, np.ndarray]:
    """By length, a row for each run of places: places before it, first sequence, offset in the sequence."""
    found, before, sequence = defaultdict(list), defaultdict(int), 0
    for lengths, n in plan:
        offset = 0
        for length in lengths:
            found[length].append((before[length], sequence, offset))
            before[length] += n
            offset += length
        sequence += n
    return {k: np.array(v, np.int64) for k, v in found.items()}


def pack_documents(df: DataFrame, tokenizer_path: str, end_id: int, capacity: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack the ids of every text, ``end_id`` behind each, into sequences of at most ``capacity`` ids.

    Returns a row per piece: doc_id, piece (from 0), start (ids of the document before
    it), length, ids_crc32, sequence_id and offset (its place in the sequence; places are
    without gaps from 0). Documents that fit stay whole; a longer one is cut into full
    pieces, only its first piece being shorter. A null text is empty and packs its end id
    alone; repeated rows are packed each; no rows give no sequences.
    """
    spark = df.sparkSession
    path = run_folder(spark, "packing")
    pieces(df, tokenizer_path, end_id, capacity, id_column, text_column).write.parquet(path)
    cut = spark.read.schema(PIECES).parquet(path)
    per_task = cut.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most `capacity` rows
        counts[row.length] = row.n
    spots = places(fill(counts, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            sequence, offset = np.empty(len(length), np.int64), np.empty(len(length), np.int64)
            for n in np.unique(length):
                own = np.flatnonzero(length == n)
                spot = spots[n][np.searchsorted(spots[n][:, 0], rank[own], side="right") - 1]
                sequence[own], offset[own] = spot[:, 1] + rank[own] - spot[:, 0], spot[:, 2]
            yield pa.record_batch([*batch.columns[:5], pa.array(sequence), pa.array(offset)], ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    ranked = cut.join(per_task.select("length", "task", earlier.alias("earlier")), ["length", "task"])
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("earlier") + F.col("nth")).alias("rank")).mapInArrow(place, PACKED)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document, closed by id 2, into 1,024-token training sequences."""
    return pack_corpus(spark.read.parquet(table_path(folder, "documents")))


def pack_corpus(docs: DataFrame) -> DataFrame:
    """The production packing of a table of documents: byte-level BPE, end id 2, 1,024 ids a sequence."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2, capacity=1024)
