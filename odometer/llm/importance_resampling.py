"""Draw documents so that their words follow a target's distribution (importance resampling).

A text's features are its runs of one to ``longest`` words. Each is hashed to a bucket,
and a bucket's gain says how much more often the target uses it than the corpus does. A
document weighs the mean gain of its features. Random noise of the right shape is added
(the Gumbel distribution's), so taking the highest scores is a weighted draw without
replacement.

Texts are read as UTF-8 bytes: one 256-byte table turns A-Z into lower case and separators
into spaces, ``bytes.split`` gives the words, and each word's CRC-32 seeds that of the
longer runs that it begins.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from odometer.workspace import run_folder, table_path

#: Letters, digits and all bytes of non-ASCII characters make up words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
#: Bytes of a text that are split at once.
PIECE = 1 << 20


@dataclass(frozen=True)
class Features:
    """Runs of up to ``longest`` words in ``buckets`` buckets."""

    longest: int = 1
    buckets: int = 10_000

    def of(self, text: bytes) -> Iterator[tuple[int, list[int]]]:
        """Piece by piece of a text: the number of its words, and the bucket of each feature that ends in it."""
        before: list[bytes] = []
        start = 0
        while start < len(text):
            end = start + PIECE
            while end < len(text) and WORD_BYTES[text[end]] != 32:
                end += 1
            words = text[start:end].translate(WORD_BYTES).split()
            found = [crc32(w) % self.buckets for w in words]
            if self.longest > 1:
                row = [*before, *words]
                seeds = list(map(crc32, row))
                for n in range(1, self.longest):
                    seeds = [crc32(b" " + w, seed) for seed, w in zip(seeds, row[n:])]
                    found += [seed % self.buckets for seed in seeds[max(len(before) - n, 0) :]]
                before = row[max(len(row) - self.longest + 1, 0) :]
            yield len(words), found
            start = end


def text_bytes(column: pa.Array) -> Iterator[bytes]:
    """Each text's bytes, one at a time; null reads as empty."""
    return (x.as_buffer().to_pybytes() if x.is_valid else b"" for x in column.cast(pa.large_binary()))


def bucket_counts(texts: DataFrame, how: Features) -> np.ndarray:
    """How often each bucket occurs in all texts. Every task sends one count per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[int] = Counter()
        for batch in batches:
            for text in text_bytes(batch.column("text")):
                for _, found in how.of(text):
                    total.update(found)
        yield pa.record_batch([pa.array(list(total), pa.int32()), pa.array(list(total.values()), pa.int64())], ["bucket", "n"])

    out = np.zeros(how.buckets, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> list[int]:
    """For each bucket, the logarithm of its share in the target over that in the corpus, in floored thousandths.

    One is added to each count, so no bucket's share is zero.
    """
    n, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return [math.floor(1000 * math.log((t + 1) * (all_corpus + n) / ((s + 1) * (all_target + n)))) for s, t in zip(corpus.tolist(), target.tolist())]


def noise(name: Column, seed: int) -> Column:
    """Gumbel noise in floored thousandths, from a hash of the seed and a document's name."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(name.cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296))).cast("long")


def resample(df: DataFrame, target: DataFrame, percent: int, least_words: int = 20, how: Features = Features(), seed: int = 2024, id_column: str = "doc_id", text_column: str = "text", target_text: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents of ``least_words`` words or more, those most like the target likelier.

    Returns a row per input row: doc_id, n_features, weight, score and rank, which counts
    the drawn ones from the highest score and is null for the others. Equal scores are
    ranked by the smaller id, a null id last; rows equal in both stand in any order. Null
    and empty texts have no features and weight 0. Other columns are ignored.
    """
    spark = df.sparkSession
    texts = df.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    gain = gains(bucket_counts(texts, how), bucket_counts(target.select(F.col(target_text).alias("text")), how))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in text_bytes(batch.column("text")):
                n_words = n = total = 0
                for some, found in how.of(text):
                    n_words, n, total = n_words + some, n + len(found), total + sum(map(gain.__getitem__, found))
                rows.append((n_words, n, total // n if n else 0))
            columns = zip(*rows) if rows else ([], [], [])
            yield pa.record_batch([batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in columns)], ["doc_id", "n_words", "n_features", "weight"])

    path = run_folder(spark, "importance-weights")
    schema = "doc_id long, n_words long, n_features long, weight long"
    texts.mapInArrow(weigh, schema).withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)).write.parquet(path)
    scored = spark.read.schema(schema + ", score long").parquet(path)

    # Scores are whole numbers within some ten thousands, whatever the corpus's size, so this
    # table is small: how many documents score higher than each score.
    fit = F.col("n_words") >= least_words
    scores = scored.where(fit).groupBy("score").agg(F.count("*").alias("n"))
    higher = scores.select("score", (F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")).alias("higher"), F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("drawn"))
    joined = scored.join(F.broadcast(higher), "score", "left")
    near = fit & (F.col("higher") < F.col("drawn"))
    place = F.col("higher") + F.row_number().over(Window.partitionBy("score").orderBy(F.isnull("doc_id"), "doc_id"))
    columns = ["doc_id", "n_features", "weight", "score"]
    drawn = joined.where(near).select(*columns, F.when(place <= F.col("drawn"), place).cast("long").alias("rank"))
    return drawn.union(joined.where(~F.coalesce(near, F.lit(False))).select(*columns, F.lit(None).cast("long")))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the documents, preferring those that use words as the benchmark does."""
    docs, benchmark = (spark.read.parquet(table_path(folder, x)) for x in ("documents", "benchmark"))
    return resample(docs, benchmark, percent=10)
