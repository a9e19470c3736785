"""Every query with a fixed answer agrees with its expected-result SQL run by DuckDB, on the small and the odd tables."""

from __future__ import annotations

import pytest

from odometer.plans import order_model, training
from tests.compare import assert_same_rows
from tests.conftest import ODD, SMALL


# Fitted values agree with the SQL closed form to about 1e-8 relative; compare to 6 digits.
MODEL_CASES = [
    (order_model.order_revenue_model, order_model.ORDER_REVENUE_REPORT_SQL),
    (training.train_evaluate_hash_split, training.HASH_SPLIT_REPORT_SQL),
]


@pytest.mark.parametrize("folder", [SMALL, ODD], ids=["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", MODEL_CASES, ids=[job.__name__ for job, _ in MODEL_CASES])
def test_model_job_matches_expected_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, folder), folder, sql, digits=6)
