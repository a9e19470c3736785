"""Properties over generated small tables with nulls, NaN, signed zeros and repeats."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from odometer.operators import cleaning

VALUES = st.sampled_from([None, math.nan, 0.0, -0.0, 1.5, 2.0])
LABELS = st.sampled_from([None, "", "a", "A", "b"])
ROWS = st.lists(st.tuples(VALUES, LABELS, st.sampled_from([None, 1, 2])), min_size=0, max_size=12)
SCHEMA = "x double, g string, n int"


def as_set(df):
    return sorted((tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect()), key=repr)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_cleaning_is_idempotent_and_agrees_with_its_report(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    once = cleaning.clean(df, ["x", "g", "n"])
    assert as_set(cleaning.clean(once, ["x", "g", "n"])) == as_set(once)
    report = cleaning.cleaning_report(df, ["x", "g", "n"]).first()
    assert report.raw_rows == len(rows)
    assert report.distinct_rows == cleaning.drop_duplicates(df).count()
    assert report.complete_rows == once.count()
    assert report.complete_rows <= report.distinct_rows <= report.raw_rows
