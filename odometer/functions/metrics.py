"""Regression error metrics as aggregate expressions.

All three metrics come from one aggregation: the squared and absolute errors
are averaged and the label's population variance gives the denominator of R²
(sum of squared deviations = n * var_pop). Rows with a null label or
prediction are skipped, and every metric is null where it is undefined (no
rows, or a constant label for R²).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def regression_metric_columns(label: str, prediction: str) -> dict[str, Column]:
    """Aggregate expressions for n_rows, mse, mae and r2 of ``prediction`` against ``label``."""
    y = F.col(label)
    p = F.col(prediction)
    usable = y.isNotNull() & p.isNotNull()
    err = F.when(usable, y - p)
    y_used = F.when(usable, y)
    mse = F.avg(err * err)
    var = F.var_pop(y_used)
    return {
        "n_rows": F.count(err),
        "mse": mse,
        "mae": F.avg(F.abs(err)),
        "r2": F.when(var > 0, F.lit(1.0) - mse / var),
    }
