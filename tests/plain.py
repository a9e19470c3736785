"""The cleaned rows, the repeatable split and the ridge fit worked out with DuckDB, hashlib and NumPy."""

from __future__ import annotations

from hashlib import md5

import duckdb
import numpy as np
import pandas as pd

from odometer.columns import FEATURES, LABEL
from odometer.plans.prepare import HASH_KEY
from odometer.plans.specs import CLEANED_ROWS_SQL


def table(folder: str, name: str) -> pd.DataFrame:
    return duckdb.sql(f"SELECT * FROM read_parquet('{folder}/{name}.parquet')").df()


def cleaned(folder: str) -> pd.DataFrame:
    """The cleaned rows with ``bucket``, the hash that deals them out."""
    con = duckdb.connect()
    con.execute(f"CREATE VIEW spec_records AS SELECT * FROM read_parquet('{folder}/spec_records.parquet')")
    rows = con.sql(CLEANED_ROWS_SQL).df()
    keys = ["|".join(map(str, (42, *key))) for key in rows[HASH_KEY].itertuples(index=False)]
    return rows.assign(bucket=[int(md5(key.encode()).hexdigest()[:8], 16) for key in keys])


def fit(rows: pd.DataFrame, features: list[str] = FEATURES, penalty: float = 0.01) -> np.ndarray:
    """Coefficients per raw unit, then the intercept; a constant feature gets 0."""
    y, x = rows[LABEL].to_numpy(float), rows[features].to_numpy(float)
    live = x.std(axis=0) > 0
    beta = np.zeros(len(features))
    if y.std() > 0:
        z = (x[:, live] - x[:, live].mean(axis=0)) / x[:, live].std(axis=0)
        target = z.T @ (y - y.mean()) / y.std() / len(y)
        beta[live] = np.linalg.solve(z.T @ z / len(y) + penalty / y.std() * np.eye(live.sum()), target) * y.std() / x[:, live].std(axis=0)
    return np.append(beta, y.mean() - beta @ x.mean(axis=0))


def predict(rows: pd.DataFrame, model: np.ndarray, features: list[str] = FEATURES) -> np.ndarray:
    """Predictions; NaN where a feature is missing."""
    return rows[features].to_numpy(float) @ model[:-1] + model[-1]


def sides(folder: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Training and test rows of the repeatable split."""
    rows = cleaned(folder)
    train = rows.bucket % 10_000 < 7_000
    return rows[train], rows[~train]
