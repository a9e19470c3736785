"""Model evaluation: error metrics in one aggregation, overall or per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark.ml import PipelineModel

from odometer.columns import LABEL, PREDICTION
from odometer.functions.metrics import regression_metric_columns
from odometer.operators.model import intercept_of, score


def evaluate(
    scored: DataFrame,
    label: str = LABEL,
    prediction: str = PREDICTION,
    by: Sequence[str] = (),
    metrics: Sequence[str] = ("n_rows", "mse", "mae", "r2"),
) -> DataFrame:
    """n_rows, mse, mae and r2 of ``prediction`` against ``label``, per group of ``by`` or overall.

    One pass over the scored rows computes all metrics (three separate
    evaluator calls would scan and score the rows three times).
    """
    columns = regression_metric_columns(label, prediction)
    aggs = [columns[name].alias(name) for name in metrics]
    grouped = scored.groupBy(*by) if by else scored
    return grouped.agg(*aggs)


def rounded(df: DataFrame, columns: Sequence[str], digits: int = 2) -> DataFrame:
    """Round ``columns`` to ``digits`` decimals, halves away from zero."""
    return df.select(*[F.round(c, digits).alias(c) if c in columns else F.col(c) for c in df.columns])


def abs_error_quantiles(scored: DataFrame, quantiles: Sequence[float], label: str = LABEL, prediction: str = PREDICTION, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of |label - prediction|: one row per q with its value.

    ``percentile_approx`` keeps a bounded-size summary per partition and merges
    them; with ``accuracy`` a the rank error is at most n / a.
    """
    err = F.abs(F.col(label) - F.col(prediction))
    values = scored.agg(F.percentile_approx(err, list(quantiles), accuracy).alias("v"))
    rows = [F.struct(F.lit(float(q)).alias("q"), F.col("v")[i].alias("value")) for i, q in enumerate(quantiles)]
    return values.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def side_counts(split: DataFrame) -> tuple[int, int]:
    """(n_train, n_test) of a written split; reads only the ``is_train`` column."""
    counts = {row["is_train"]: row["n"] for row in split.groupBy("is_train").agg(F.count(F.lit(1)).alias("n")).collect()}
    return int(counts.get(True, 0)), int(counts.get(False, 0))


def split_report(split: DataFrame, model: PipelineModel, label: str = LABEL) -> DataFrame:
    """One row: n_train, n_test, and mse, mae, r2 over the test rows, plus the intercept.

    Only the test side is scored; the side counts come from the split's
    ``is_train`` column alone (a partition column when the split is written
    partitioned, so counting it reads no data columns).
    """
    n_train, n_test = side_counts(split)
    test = split.filter(~F.col("is_train"))
    metrics = evaluate(score(model, test), label=label, metrics=("mse", "mae", "r2"))
    return metrics.select(
        F.lit(n_train).cast("bigint").alias("n_train"),
        F.lit(n_test).cast("bigint").alias("n_test"),
        "mse",
        "mae",
        "r2",
        F.lit(intercept_of(model)).alias("intercept"),
    )
