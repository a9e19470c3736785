"""Token-id files: texts encoded once, stored as Simple-8b words in document order.

A data set is a Parquet table whose rows are runs of whole documents in ascending id
order; Spark's committer makes a lost executor's unfinished files disappear. Columns:
``shard`` (the writing task; shards follow one another in id order), ``first`` (ids of
the shard before this run), ``doc_ids`` and ``lengths`` of the run's documents, and the
coded ids as little-endian 64-bit ``words``, ``blocks`` and ``escapes`` (see simple8b).
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from odometer.llm.encoding import encoder
from odometer.llm.simple8b import Packed, pack, unpack
from odometer.llm.texts import byte_slices
from odometer.workspace import run_folder, table_path

RUNS = "shard int, first long, n_ids long, doc_ids array<long>, lengths array<long>, words binary, blocks binary, escapes binary"
READ = "doc_id long, start long, n_tokens long, ids_crc32 long"


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids with ``end_id`` behind each document, and the new bounds."""
    return np.insert(ids, bounds[1:], np.uint32(end_id)), bounds + np.arange(len(bounds))


def write_token_files(df: DataFrame, path: str, tokenizer_path: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write the ids of every text, ``end_id`` behind each, to a new data set at ``path``.

    A null text is empty and holds its end id alone. Null document ids come first;
    documents of equal id stand in order of their text. Other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library, shard, first = encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in byte_slices(batch, text_column):
                ids, bounds = with_end(*library.encode(part.column(text_column)), end_id)
                packed = pack(ids)
                coded = [pa.array([x.astype("<u8").tobytes()], pa.binary()) for x in (packed.words, packed.blocks, packed.escapes)]
                yield pa.record_batch(
                    [pa.array([shard], pa.int32()), pa.array([first]), pa.array([len(ids)]), pa.array([part.column(id_column).to_pylist()], pa.list_(pa.int64())), pa.array([np.diff(bounds)], pa.list_(pa.int64())), *coded],
                    ["shard", "first", "n_ids", "doc_ids", "lengths", "words", "blocks", "escapes"],
                )
                first += len(ids)

    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.select(id_column, text_column).repartitionByRange(tasks, id_column).sortWithinPartitions(id_column, text_column)
    ordered.mapInArrow(encode, RUNS).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document of a data set as read back: doc_id, start (ids of all documents before it), n_tokens, ids_crc32.

    ids_crc32 is the unsigned CRC-32 of the document's ids as little-endian 32-bit integers.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                value = lambda name: batch.column(name)[row]
                coded = [np.frombuffer(value(x).as_buffer(), "<u8") for x in ("words", "blocks", "escapes")]
                data = memoryview(unpack(Packed(*coded, value("n_ids").as_py())).astype("<u4").tobytes())
                lengths = value("lengths").values.to_numpy()
                ends = np.cumsum(lengths)
                crc = [zlib.crc32(data[4 * (b - n) : 4 * b]) for b, n in zip(ends.tolist(), lengths.tolist())]
                yield pa.record_batch([value("doc_ids").values, pa.array(ends - lengths + value("first").as_py() + value("before").as_py()), pa.array(lengths), pa.array(crc, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    runs = spark.read.schema(RUNS).parquet(path)
    # One row per writing task, so small enough for one task's window and for a broadcast.
    shards = runs.groupBy("shard").agg(F.sum("n_ids").alias("ids"))
    before = F.sum("ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, 0)) - F.col("ids")
    return runs.join(F.broadcast(shards.select("shard", before.alias("before"))), "shard").mapInArrow(decode, READ)


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of every document, each closed by id 2, and return every document as the files hold it."""
    path = run_folder(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(spark.read.parquet(table_path(folder, "documents")), path, tokenizer, end_id=2)
    return read_token_files(spark, path)
