"""Physical plans: scoring stays a projection, reports scan once, filters and pruning reach the scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from odometer.columns import CONTENT
from odometer.operators import cleaning, model as mdl, profiling
from odometer.plans import order_model, persistence, prepare as prep, requests, upkeep
from odometer.sources.tables import read_table
from tests.conftest import SMALL


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def groupings(df) -> list[str]:
    """The shuffles and groupings of a plan, in the order in which they run."""
    return re.findall(r"^\(\d+\) (Exchange|\w*Aggregate)", plan_of(df), flags=re.M)


@pytest.fixture(scope="module")
def fitted(spark):
    return prep.prepare(spark, SMALL, "test-plans")


def test_scoring_has_no_shuffle_and_no_python(fitted):
    plan = plan_of(mdl.score(fitted.model, fitted.test))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_cleaning_report_scans_once_and_prunes(spark):
    plan = plan_of(cleaning.cleaning_report(prep.raw_specs(spark, SMALL), CONTENT))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, flags=re.M)) == 1
    assert "source_file" not in plan.split("ReadSchema:")[1].splitlines()[0]


def test_cleaning_filter_reaches_the_scan(spark):
    plan = plan_of(cleaning.clean(prep.raw_specs(spark, SMALL), CONTENT))
    assert "PushedFilters: [IsNotNull(MPG)" in plan


@pytest.mark.parametrize(
    "grouped",
    [
        cleaning.clean,
        cleaning.counted_rows,
        cleaning.cleaning_report,
        profiling.duplicate_row_groups,
        cleaning.drop_duplicates,
        upkeep.first_loads,
    ],
)
def test_distinct_rows_are_grouped_after_their_only_shuffle(spark, grouped):
    assert groupings(grouped(prep.raw_specs(spark, SMALL)))[:3] == ["Exchange", "HashAggregate", "HashAggregate"]


def test_request_versions_are_grouped_after_their_only_shuffle(spark):
    assert groupings(persistence.saved_model_score(spark, SMALL)) == ["Exchange", "HashAggregate", "HashAggregate"]


def test_complete_requests_are_left_out_before_the_quarantine_shuffle(spark):
    plan = plan_of(requests.incomplete_versions(spark, SMALL))
    assert re.findall(r"^\(\d+\) (Filter|Exchange)", plan, flags=re.M) == ["Filter", "Exchange"]


def test_order_features_prune_lineitem_and_aggregate_before_the_join(spark):
    orders = read_table(spark, SMALL, "orders").select("o_orderkey", "o_orderpriority", "o_orderdate")
    lineitem = read_table(spark, SMALL, "lineitem").select("l_orderkey", "l_quantity", "l_discount", "l_tax", "l_extendedprice")
    plan = plan_of(order_model.order_features(orders, lineitem))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema:")]
    assert all("l_shipdate" not in s and "o_totalprice" not in s for s in schemas)
    nodes = plan.split("\n\n")[0]
    assert nodes.index("Join") < nodes.rindex("HashAggregate")
