"""Token counts of whole texts with a SentencePiece model.

Spark spreads the rows; each task encodes batches of about equal bytes and keeps only
the lengths. Texts above ``SPLIT_BYTES`` are encoded in parts cut at single spaces
between words, where the model's merges never join, so the parts' counts add up to the
count of the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from odometer.llm.texts import byte_slices, utf8
from odometer.workspace import table_path

BATCH_BYTES = 1 << 20
SPLIT_BYTES = 32 << 10
SCHEMA = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"


@lru_cache(maxsize=2)
def load(path: str) -> tuple[SentencePieceProcessor, bool]:
    """The model, and whether texts may be cut at single spaces.

    They may if the model starts every text as if a space stood before it, so that a part
    without its leading space encodes as it did inside the text, and if no piece reaches
    over a space.
    """
    model = SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    splits = model.encode("a a") == model.encode("a") * 2 and not any("▁" in x.lstrip("▁") for x in pieces)
    return model, splits


def parts(text: str, size: int) -> list[str]:
    """The text cut at single spaces between ASCII letters or digits, each part at least ``size`` characters long."""
    found, start = [], 0
    gap = re.compile(r"(?<=[A-Za-z0-9]) (?=[A-Za-z0-9])")
    while m := gap.search(text, start + size):
        found.append(text[start : m.start()])
        start = m.end()
    return [*found, text[start:]]


def token_counts(df: DataFrame, model_path: str, limit: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: doc_id, n_bytes (UTF-8), n_tokens and over_limit (n_tokens > limit).

    A null text counts as empty: no bytes, no tokens. Repeated rows each get a row, a null
    id stays null, and other columns are ignored. Begin and end tokens are not counted;
    special strings inside a text are ordinary text.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, splits = load(model_path)
        for batch in batches:
            for part in byte_slices(batch, text_column, BATCH_BYTES):
                column = part.column(text_column).fill_null("")
                sizes = np.diff(utf8(column)[1])
                texts = [parts(x, SPLIT_BYTES) if splits and n > SPLIT_BYTES else [x] for x, n in zip(column.to_pylist(), sizes.tolist())]
                counts = list(map(len, model.encode([x for xs in texts for x in xs], num_threads=1)))
                owner = np.repeat(np.arange(len(texts)), [len(xs) for xs in texts])
                n = np.bincount(owner, weights=counts, minlength=len(texts)).astype(np.int64)
                yield pa.record_batch([part.column(id_column).cast(pa.int64()), pa.array(sizes), pa.array(n), pa.array(n > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return df.select(id_column, text_column).mapInArrow(count, SCHEMA)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a 4,096-token context window."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts(spark.read.parquet(table_path(folder, "documents")), model, limit=4096)
