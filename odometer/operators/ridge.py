"""Closed-form ridge regression from aggregated moments.

For many small fits over the same rows - one per group, or one per setting
of a sweep - the data is scanned once: Spark aggregates the count, means and
population co-moments of the label and features (per group if asked), and the
k x k system of each fit is solved on those few numbers. ``covar_pop`` is an
online (Welford-style) aggregate, so the moments are numerically stable and
combine across partitions.

The solution is the one Spark ML's normal-equation solver gives for
``LinearRegression(regParam=lam, elasticNetParam=0, standardization=True)``:
with R the feature correlations, r the feature-label correlations and sigma
the population standard deviations,

    (R + (lam / sigma_y) I) b = r
    beta_j    = b_j * sigma_y / sigma_j      (0 for a constant feature)
    intercept = mean_y - sum_j beta_j * mean_j
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType


# The per-group solve runs in Python workers; ship this module's functions with
# the task instead of requiring the package to be installed on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _mean_name(i: int) -> str:
    return f"_mean_{i}"


def _cov_name(i: int, j: int) -> str:
    return f"_cov_{i}_{j}"


def moment_columns(columns: Sequence[str]) -> list[Column]:
    """Aggregates for n, the mean of each column and the population covariance of each pair."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.avg(F.col(c).cast("double")).alias(_mean_name(i)) for i, c in enumerate(columns)]
    for i, a in enumerate(columns):
        for j in range(i, len(columns)):
            aggs.append(F.covar_pop(F.col(a).cast("double"), F.col(columns[j]).cast("double")).alias(_cov_name(i, j)))
    return aggs


def moments_from_record(record, m: int) -> tuple[int, np.ndarray, np.ndarray]:
    """(n, means, covariance matrix) from one row of ``moment_columns`` output."""
    n = int(record["_n"])
    mean = np.array([record[_mean_name(i)] for i in range(m)], dtype=float)
    cov = np.zeros((m, m))
    for i in range(m):
        for j in range(i, m):
            cov[i, j] = cov[j, i] = record[_cov_name(i, j)]
    return n, mean, cov


def solve_ridge(
    mean: np.ndarray, cov: np.ndarray, label: int, features: Sequence[int], reg_param: float
) -> tuple[list[float], float]:
    """Per-raw-unit coefficients and intercept of the ridge fit, from moments (see module doc)."""
    features = list(features)
    sd = np.sqrt(np.clip(np.diag(cov), 0.0, None))
    sd_y = sd[label]
    beta = np.zeros(len(features))
    live = [k for k, f in enumerate(features) if sd[f] > 0]
    if sd_y > 0 and live:
        idx = [features[k] for k in live]
        corr = cov[np.ix_(idx, idx)] / np.outer(sd[idx], sd[idx])
        target = cov[idx, label] / (sd[idx] * sd_y)
        system = corr + (reg_param / sd_y) * np.eye(len(idx))
        try:
            b = np.linalg.solve(system, target)
        except np.linalg.LinAlgError:
            b = np.linalg.lstsq(system, target, rcond=None)[0]
        beta[live] = b * sd_y / sd[idx]
    intercept = float(mean[label] - float(np.dot(beta, mean[features])))
    return [float(v) for v in beta], intercept


def merged_moments(parts: Sequence[tuple[int, np.ndarray, np.ndarray]]) -> tuple[int, np.ndarray, np.ndarray]:
    """The moments of several disjoint sets of rows together."""
    n = sum(part[0] for part in parts)
    mean = sum(part[0] * part[1] for part in parts) / n
    return n, mean, sum(k * (cov + np.outer(m - mean, m - mean)) for k, m, cov in parts) / n


def squared_error(mean: np.ndarray, cov: np.ndarray, label: int, features: Sequence[int], beta: Sequence[float], intercept: float) -> float:
    """The mean squared error of a linear model over the rows that the moments describe."""
    weights = np.zeros(len(mean))
    weights[label] = 1.0
    weights[list(features)] -= beta
    return float(weights @ cov @ weights + (weights @ mean - intercept) ** 2)


def lasso_path(cov: np.ndarray, label: int, features: Sequence[int], shares: Sequence[float], tolerance: float = 1e-10) -> tuple[float, list[np.ndarray]]:
    """Fits with an L1 penalty instead, by coordinate descent on the moments.

    Returns the least penalty at which every coefficient is 0, and for each share of it
    (descending) the coefficients per raw unit. A constant feature gets 0.
    """
    features = np.array(features)
    sd = np.sqrt(np.clip(np.diag(cov), 0.0, None))
    live = [j for j, f in enumerate(features) if sd[f] > 0 and sd[label] > 0]
    idx = features[live]
    corr = (cov[np.ix_(idx, idx)] / np.outer(sd[idx], sd[idx])).tolist()
    target = (cov[idx, label] / (sd[idx] * sd[label])).tolist()
    most = max(map(abs, target), default=0.0)
    b, path = [0.0] * len(live), []
    for share in shares:
        change = np.inf
        while change > tolerance:
            change = 0.0
            for j, row in enumerate(corr):
                left = target[j] - sum(r * v for r, v in zip(row, b)) + b[j]
                new = max(abs(left) - share * most, 0.0) * (1 if left > 0 else -1)
                change, b[j] = max(change, abs(new - b[j])), new
        beta = np.zeros(len(features))
        beta[live] = np.array(b) * sd[label] / sd[idx]
        path.append(beta)
    return float(most * sd[label]), path


def fit_from_moments(df: DataFrame, label: str, features: Sequence[str], reg_param: float) -> tuple[int, list[float], float]:
    """One ridge fit over all rows of ``df``: (n, beta, intercept). One aggregation pass."""
    columns = [label, *features]
    record = df.agg(*moment_columns(columns)).first().asDict()
    n, mean, cov = moments_from_record(record, len(columns))
    if n == 0:
        return 0, [float("nan")] * len(features), float("nan")
    beta, intercept = solve_ridge(mean, cov, 0, range(1, len(columns)), reg_param)
    return n, beta, intercept


def grouped_ridge(
    df: DataFrame, group_cols: Sequence[str], label: str, features: Sequence[str], reg_param: float, min_rows: int = 2
) -> DataFrame:
    """One ridge fit per group: group columns, n_train, intercept and coefficients (per raw unit).

    Spark aggregates each group's moments with map-side partial aggregation -
    a huge group costs no more than a small one - and each group's k x k
    system is solved in an Arrow-batched ``mapInPandas`` over the one-row-per-
    group moments. Groups with fewer than ``min_rows`` rows are left out.
    """
    columns = [label, *features]
    m = len(columns)
    stats = df.groupBy(*group_cols).agg(*moment_columns(columns)).filter(F.col("_n") >= min_rows)
    out_schema = StructType(
        [df.schema[g] for g in group_cols]
        + [
            StructField("n_train", LongType()),
            StructField("intercept", DoubleType()),
            StructField("coefficients", ArrayType(DoubleType())),
        ]
    )

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for record in batch.to_dict("records"):
                n, mean, cov = moments_from_record(record, m)
                beta, intercept = solve_ridge(mean, cov, 0, range(1, m), reg_param)
                out.append({**{g: record[g] for g in group_cols}, "n_train": n, "intercept": intercept, "coefficients": beta})
            yield pd.DataFrame(out, columns=[f.name for f in out_schema.fields])

    return stats.mapInPandas(solve, out_schema)
