"""Choosing the model's settings: cross-validated penalties, and the features that an L1 penalty keeps.

The rows are aggregated to moments once. Every fit and every squared error then comes
from those few numbers, so more folds, settings or steps cost no further pass.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odometer.columns import FEATURES, LABEL, SPLIT_SEED
from odometer.operators import ridge
from odometer.operators.splitting import hash_bucket, hash_key, hash_split, train_rows
from odometer.plans.prepare import HASH_KEY
from odometer.plans.specs import cleaned_rows
from odometer.sources.tables import read_table

FOLDS = 10
STEPS = 30


def penalty_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and deviation of each setting's squared error over ten folds, and which setting is best.

    Folds are dealt by the hash of the repeatable split, so rows of one key share a fold.
    A fold's moments, taken from the total, leave those of the other nine. Folds without
    rows take no part.
    """
    configs = read_table(spark, folder, "fit_configs").orderBy("config_id").collect()  # one row per setting
    columns = list(dict.fromkeys(c for config in configs for c in [config.label_col, *config.feature_cols]))
    fold = (hash_bucket(hash_key(SPLIT_SEED, HASH_KEY)) % FOLDS).alias("fold")
    records = cleaned_rows(spark, folder).groupBy(fold).agg(*ridge.moment_columns(columns)).collect() if configs else []
    parts = [ridge.moments_from_record(r.asDict(), len(columns)) for r in sorted(records, key=lambda r: r.fold)]
    rows = []
    for config in configs:
        label, features = columns.index(config.label_col), [columns.index(f) for f in config.feature_cols]
        errors = []
        for i, (_, mean, cov) in enumerate(parts):
            others = parts[:i] + parts[i + 1 :]
            if others:
                _, center, spread = ridge.merged_moments(others)
                errors.append(ridge.squared_error(mean, cov, label, features, *ridge.solve_ridge(center, spread, label, features, config.reg_param)))
        mean_mse = float(np.mean(errors)) if errors else None
        rows.append((config.config_id, config.reg_param, len(features), mean_mse, float(np.std(errors, ddof=1)) if len(errors) > 1 else None))
    best = min(rows, key=lambda r: (r[3] is None, r[3] or 0.0, r[0]))[0] if rows else None
    schema = "config_id int, reg_param double, n_features int, mean_mse double, sd_mse double, is_best boolean"
    return spark.createDataFrame([(*r, r[0] == best) for r in rows], schema)


def elastic_net_path(spark: SparkSession, folder: str) -> DataFrame:
    """Each feature's coefficient at 30 L1 penalties, falling tenfold every ten steps from the least that drops all features."""
    train = train_rows(hash_split(cleaned_rows(spark, folder), HASH_KEY))
    columns = [LABEL, *FEATURES]
    record = train.agg(*ridge.moment_columns(columns)).first().asDict()
    schema = "step int, penalty double, feature string, coefficient double"
    if not record["_n"]:
        return spark.createDataFrame([], schema)
    _, _, cov = ridge.moments_from_record(record, len(columns))
    shares = [10 ** (-k / 10) for k in range(1, STEPS + 1)]
    most, path = ridge.lasso_path(cov, 0, range(1, len(columns)), shares)
    return spark.createDataFrame([(k, most * share, name, float(b) + 0.0) for k, (share, beta) in enumerate(zip(shares, path), 1) for name, b in zip(FEATURES, beta)], schema)
