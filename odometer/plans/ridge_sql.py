"""Expected-result SQL (DuckDB dialect) for a ridge fit on a hash split, evaluated on the test side.

The statement states the fit declaratively: correlations and population
deviations of the training rows, the system (R + (lam / sigma_y) I) b = r
solved by Gauss-Jordan elimination in a recursive CTE (one pivot per step; the
matrix is positive definite, so no row swaps), coefficients per raw unit, and
the test metrics. A constant feature keeps a unit row and gets 0.
"""

from __future__ import annotations

from collections.abc import Sequence


def hash_side_sql(key_columns: Sequence[str], seed: int = 42, fraction: float = 0.7) -> str:
    """``is_train`` from the MD5 bucket of ``seed|k1|k2...``, as the Spark hash split computes it."""
    key = ", ".join([f"'{seed}'", *key_columns])
    return f"CAST('0x' || substr(md5(concat_ws('|', {key})), 1, 8) AS BIGINT) % 10000 < {int(round(fraction * 10000))}"


def ridge_report_sql(rows_sql: str, label: str, features: Sequence[str], side_sql: str, reg_param: float = 0.01) -> str:
    """One row: n_train, n_test, mse, mae, r2 (test side) and intercept of the ridge fit."""
    k = len(features)
    x = [f"CAST({f} AS DOUBLE)" for f in features]
    moments = ", ".join(
        [f"AVG(CAST({label} AS DOUBLE)) AS my", f"STDDEV_POP(CAST({label} AS DOUBLE)) AS sy"]
        + [f"AVG({x[i]}) AS m{i}" for i in range(k)]
        + [f"STDDEV_POP({x[i]}) AS s{i}" for i in range(k)]
        + [f"COVAR_POP({x[i]}, {x[j]}) AS c{i}_{j}" for i in range(k) for j in range(i + 1, k)]
        + [f"COVAR_POP({x[i]}, CAST({label} AS DOUBLE)) AS cy{i}" for i in range(k)]
    )

    def entry(i: int, j: int) -> str:
        if i == j:
            return f"(1.0 + {float(reg_param)!r} / sy)"
        a, b = min(i, j), max(i, j)
        return f"(CASE WHEN s{a} > 0 AND s{b} > 0 THEN c{a}_{b} / (s{a} * s{b}) ELSE 0.0 END)"

    rows = []
    for i in range(k):
        cells = [entry(i, j) for j in range(k)]
        cells.append(f"(CASE WHEN s{i} > 0 THEN cy{i} / (s{i} * sy) ELSE 0.0 END)")
        rows.append("[" + ", ".join(f"CAST({c} AS DOUBLE)" for c in cells) + "]")
    matrix = "[" + ", ".join(rows) + "]"
    betas = ", ".join(f"CASE WHEN s{i} > 0 THEN g.M[{i + 1}][{k + 1}] * sy / s{i} ELSE 0.0 END AS b{i}" for i in range(k))
    intercept = "my - (" + " + ".join(f"b{i} * m{i}" for i in range(k)) + ")"
    prediction = "c.intercept + " + " + ".join(f"c.b{i} * {x[i]}" for i in range(k))
    return f"""
WITH RECURSIVE
rows AS (SELECT *, {side_sql} AS is_train FROM ({rows_sql})),
m AS (SELECT {moments} FROM rows WHERE is_train),
a AS (SELECT {matrix} AS M FROM m),
gj(k, M) AS (
  SELECT 0, M FROM a
  UNION ALL
  SELECT k + 1, list_transform(range(1, {k + 1}), lambda i: list_transform(range(1, {k + 2}), lambda j:
      CASE WHEN i = k + 1 THEN M[k + 1][j] / M[k + 1][k + 1]
           ELSE M[i][j] - M[i][k + 1] * M[k + 1][j] / M[k + 1][k + 1] END))
  FROM gj WHERE k < {k}
),
b AS (SELECT {betas}, my, {", ".join(f"m{i}" for i in range(k))} FROM gj g, m WHERE g.k = {k}),
c AS (SELECT *, CASE WHEN (SELECT sy FROM m) > 0 THEN {intercept} ELSE my END AS intercept FROM b),
t AS (SELECT CAST({label} AS DOUBLE) AS y, {prediction} AS p FROM rows, c WHERE NOT is_train)
SELECT (SELECT COUNT(*) FROM rows WHERE is_train) AS n_train,
       (SELECT COUNT(*) FROM rows WHERE NOT is_train) AS n_test,
       AVG((y - p) * (y - p)) AS mse,
       AVG(ABS(y - p)) AS mae,
       CASE WHEN VAR_POP(y) > 0 THEN 1 - AVG((y - p) * (y - p)) / VAR_POP(y) END AS r2,
       (SELECT intercept FROM c) AS intercept
FROM t
"""
