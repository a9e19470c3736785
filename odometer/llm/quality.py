"""Score texts for quality with an additive model learned from labelled documents.

The model is fitted on the driver to the text statistics of at most ``rows`` labelled
documents, chosen by a hash of their id. Scoring reads every text once, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from odometer.llm import additive_model
from odometer.llm.text_features import NAMES, text_features
from odometer.llm.texts import byte_slices
from odometer.workspace import table_path

#: Labelled documents that a model is fitted to at most.
FIT_ROWS = 20_000


def fit_quality(df: DataFrame, labels: DataFrame, rows: int = FIT_ROWS, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> additive_model.AdditiveModel:
    """Learn from the texts of ``df`` whose id has a label of 0 or 1 in ``labels``.

    Labels are never inputs of a score; null ids and other labels are left out.
    """
    known = labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull()).select(F.col(id_column).alias("__id"), F.col(label_column).alias("__label"))
    sample = known.orderBy(F.xxhash64("__id"), "__id").limit(rows)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "__text"):
                found = text_features(part.column("__text"))
                yield pa.record_batch([part.column("__label").cast(pa.float64()), *found.T], ["label", *NAMES])

    texts = df.select(F.col(id_column).alias("__id"), F.col(text_column).alias("__text"))
    labelled = texts.join(F.broadcast(sample), "__id").select("__label", "__text")  # `rows` rows at most
    table = labelled.mapInArrow(features, ", ".join(f"{x} double" for x in ["label", *NAMES])).toPandas().to_numpy(float).reshape(-1, len(NAMES) + 1)
    table = table[np.lexsort(table.T)]  # the fit does not depend on the order in which tasks end
    return additive_model.fit(table[:, 1:], table[:, 0])


def with_quality(df: DataFrame, model: additive_model.AdditiveModel, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """Add the probability of good quality. Null and empty texts get the score of a text whose statistics are all 0.

    All rows and columns stay; a column named like ``score_column`` is replaced.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, text_column):
                yield pa.record_batch([*part.columns, pa.array(model.predict(text_features(part.column(text_column))))], [*part.schema.names, score_column])

    df = df.drop(score_column)
    return df.mapInArrow(score, T.StructType([*df.schema.fields, T.StructField(score_column, T.DoubleType())]))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a third of the ids is held out of the fit, to measure the model on."""
    docs, labels = (spark.read.parquet(table_path(folder, x)) for x in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit_quality(docs, labels.where(~held_out))
    scored = with_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
