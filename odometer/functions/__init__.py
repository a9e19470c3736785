"""Reusable column expressions, all built from Spark SQL built-ins."""

from odometer.functions.values import (
    all_present,
    hashable,
    is_missing,
    missing_columns,
    utc_date,
    utc_month,
)
from odometer.functions.metrics import regression_metric_columns

__all__ = [
    "all_present",
    "hashable",
    "is_missing",
    "missing_columns",
    "regression_metric_columns",
    "utc_date",
    "utc_month",
]
