"""Shared first steps of the model jobs: clean, split, write the split, fit.

The cleaned and split rows are written once, as a Parquet table partitioned
by ``is_train``; every later step reads that table, so the training side and
the test side are each read without scanning the other, and the lineage of
the cleaning shuffle is cut.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from odometer.columns import CONTENT, FEATURES, REG_PARAM, SPLIT_SEED, TRAIN_FRACTION
from odometer.operators.cleaning import clean
from odometer.operators.model import fit_pipeline, save_model
from odometer.operators.splitting import hash_split, random_split, test_rows, train_rows
from odometer.sources.tables import read_table, write_and_reread
from odometer.workspace import run_folder

# Key columns of the repeatable split of the specification rows.
HASH_KEY = ["Cylinders", "Horsepower", "Weight", "Year"]


def raw_specs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "spec_records")


def write_cleaned(spark: SparkSession, folder: str, run: str) -> DataFrame:
    """Clean spec_records and write it to ``run``/cleaned; return the written table."""
    return write_and_reread(clean(raw_specs(spark, folder), CONTENT), f"{run}/cleaned")


def write_split(df: DataFrame, path: str) -> DataFrame:
    """Write a split (rows plus ``is_train``) partitioned by side; return it read back."""
    df.write.mode("overwrite").partitionBy("is_train").parquet(path)
    # The stored schema, with the partition column read back as boolean.
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass
class Prepared:
    """A run folder with its cleaned table, written split and (optionally) fitted model."""

    run: str
    cleaned: DataFrame
    split: DataFrame
    model: PipelineModel | None = None
    model_path: str | None = None
    extra: dict = field(default_factory=dict)

    @property
    def train(self) -> DataFrame:
        return train_rows(self.split)

    @property
    def test(self) -> DataFrame:
        return test_rows(self.split)


def prepare(
    spark: SparkSession,
    folder: str,
    job: str,
    *,
    split: str = "random",
    fit: bool = True,
    save: bool = False,
    reg_param: float = REG_PARAM,
) -> Prepared:
    """Clean, split (``random`` seeded 42, or ``hash``) and optionally fit and save the model."""
    run = run_folder(spark, job)
    cleaned = clean(raw_specs(spark, folder), CONTENT)
    if split == "random":
        assigned = random_split(cleaned, TRAIN_FRACTION, SPLIT_SEED)
    elif split == "hash":
        assigned = hash_split(cleaned, HASH_KEY, TRAIN_FRACTION, SPLIT_SEED)
    else:
        raise ValueError(f"unknown split {split!r}")
    written = write_split(assigned, f"{run}/split").select(*CONTENT, "is_train")
    prepared = Prepared(run=run, cleaned=written.drop("is_train"), split=written)
    if fit:
        # The written table gives just the columns and the side that each stage needs; a cached copy costs more.
        prepared.model = fit_pipeline(prepared.train, features=FEATURES, reg_param=reg_param, persist=False)
        if save:
            prepared.model_path = f"{run}/model"
            save_model(prepared.model, prepared.model_path)
    return prepared
