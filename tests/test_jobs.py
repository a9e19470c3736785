"""Model and persistence jobs against values worked out with NumPy over the same split, and what jobs write beside their result."""

from __future__ import annotations

import glob

import numpy as np
import pytest
from pyspark.sql import functions as F

from odometer.columns import CONTENT, FEATURES
from odometer.plans import persistence, prepare as prep, requests, specs, training
from tests.conftest import SMALL
from tests.test_plans import plan_of


@pytest.fixture(scope="module")
def split(spark):
    """The cleaned rows with their side. The seeded split gives the same sides in every run."""
    return prep.prepare(spark, SMALL, "test-jobs", fit=False).split.toPandas()


def test_string_index_numbers_by_frequency(spark, split):
    counts = split[split.is_train].Origin.value_counts()
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    got = sorted(map(tuple, training.string_index(spark, SMALL).collect()), key=lambda r: r[2])
    assert got == [(origin, n, float(i)) for i, (origin, n) in enumerate(ranked)]


def test_features_are_assembled_and_scaled(spark, split):
    deviation = split[split.is_train][FEATURES].astype(float).std(ddof=1).to_numpy()
    assembled, scaled = training.assemble_features(spark, SMALL).collect(), training.standard_scale(spark, SMALL).collect()
    assert len(assembled) == len(scaled) == len(split)
    assert all(r.features == [float(r[c]) for c in FEATURES] for r in assembled)
    assert all(np.allclose(r.scaled_features, np.array([float(r[c]) for c in FEATURES]) / deviation) for r in scaled)


def test_scores_and_report_follow_the_fit(spark, split):
    scored = training.batch_score(spark, SMALL).collect()
    known = {r.Origin: r.origin_index for r in training.string_index(spark, SMALL).collect()}
    assert len(scored) == len(split) and all(r.origin_index == known.get(r.Origin) for r in scored)
    test = {tuple(r) for r in split[~split.is_train][CONTENT].itertuples(index=False)}
    error = np.array([r.prediction - r.MPG for r in scored if tuple(r[c] for c in CONTENT) in test])
    report = training.evaluation_report(spark, SMALL).first()
    assert report.n_rows == len(error) == len(test)
    assert report.mse == pytest.approx((error**2).mean(), abs=0.0051) and report.mae == pytest.approx(abs(error).mean(), abs=0.0051)
    spread = split[~split.is_train].MPG.var(ddof=0)
    fit = {r.term: r.coefficient for r in training.ridge_fit(spark, SMALL).collect()}
    assert report.r2 == round(1 - (error**2).mean() / spread, 2) and report.intercept == round(fit["intercept"], 2)
    for job, name, value in [(training.eval_mse, "mse", (error**2).mean()), (training.eval_mae, "mae", abs(error).mean()), (training.eval_r2, "r2", 1 - (error**2).mean() / spread)]:
        found = job(spark, SMALL)
        assert found.columns == ["n_rows", name] and tuple(found.first()) == pytest.approx((len(error), value), rel=1e-9)
    chosen = persistence.select_columns(spark, SMALL)
    assert chosen.columns == ["MPG", "prediction"]
    assert sorted(r.prediction - r.MPG for r in chosen.collect()) == pytest.approx(sorted(error))


def test_a_saved_model_is_loaded_and_not_fitted_again(spark):
    persistence.save_reload_score(spark, SMALL).count()
    path = persistence.saved_model(spark, SMALL)
    files = lambda: sorted(glob.glob(f"{path.removeprefix('file:')}/**", recursive=True))
    before = files()
    first, second = (sorted(map(tuple, persistence.saved_model_score(spark, SMALL).collect()), key=repr) for _ in range(2))
    assert first == second and len(first) == requests.requests_table(spark, SMALL).select("request_id", "requested_at").distinct().count()
    assert persistence.saved_model(spark, SMALL) == path and files() == before and len(before) > 5


def test_saved_scores_follow_the_fit(spark, scratch):
    # A made-up table of requests with gaps, an unseen Origin, a later version and a copy.
    table = requests.requests_table(spark, SMALL)
    gaps = table.limit(60).withColumn("Weight", F.when(F.col("request_id") % 3 == 0, None).otherwise(F.col("Weight"))).withColumn("Accelerate", F.when(F.col("request_id") % 5 == 0, float("nan")).otherwise(F.col("Accelerate")))
    later = table.limit(5).withColumn("requested_at", F.col("requested_at") + F.expr("INTERVAL 1 DAY")).withColumn("Origin", F.lit("Nowhere"))
    rows = gaps.union(later).union(later)
    fit = {r.term: r.coefficient for r in training.ridge_fit(spark, SMALL).collect()}
    want = rows.toPandas().drop_duplicates(["request_id", "requested_at"]).set_index(["request_id", "requested_at"])
    want = want[FEATURES].astype(float) @ [fit[c] for c in FEATURES] + fit["intercept"]
    got = persistence.score_saved(spark, persistence.saved_model(spark, SMALL), rows).toPandas().set_index(["request_id", "requested_at"]).prediction
    assert len(got) == len(want) and 0 < want.isna().sum() < len(want)
    assert np.allclose(got.sort_index(), want.sort_index(), equal_nan=True)


def test_written_table_is_described(spark, split):
    rows = specs.parquet_scan(spark, SMALL).collect()
    assert [r.column_name for r in sorted(rows, key=lambda r: r.position)] == CONTENT
    assert [r.data_type for r in sorted(rows, key=lambda r: r.position)] == ["double", "int", "double", "int", "int", "double", "int", "string", "string"]
    assert {r[-1] for r in rows} == {len(split)}


def test_the_newest_cleaned_table_is_found(spark, scratch):
    rows = prep.raw_specs(spark, SMALL)
    rows.limit(40).write.parquet(f"{scratch}/spec_records.parquet")
    assert specs.latest_cleaned_table(spark, scratch) is None
    specs.clean_spec_records(spark, scratch)
    rows.write.mode("append").parquet(f"{scratch}/spec_records.parquet")
    count = specs.clean_spec_records(spark, scratch).count()
    assert specs.latest_cleaned_table(spark, scratch).count() == count > 40


def test_unseen_origins_read_three_request_columns(spark):
    schemas = [x for x in plan_of(requests.unseen_origin_requests(spark, SMALL)).splitlines() if x.startswith("ReadSchema:") and "request_id" in x]
    assert schemas and all(x.count(":") == 4 for x in schemas)


def test_lab_codes_ignore_all_surrounding_white_space(spark, scratch):
    # Made-up measurements of one lab, its code followed by a tab or led by a space.
    rows = spark.createDataFrame([(1, 5, "ab1\t", 20.0), (2, 5, " AB1", 21.0)], "measurement_id long, request_id long, lab_code string, measured_mpg double")
    rows.withColumn("measured_at", F.current_timestamp()).write.parquet(f"{scratch}/mpg_measurements.parquet")
    requests.requests_table(spark, SMALL).limit(1).write.parquet(f"{scratch}/score_requests.parquet")
    assert requests.measurement_consensus(spark, scratch).first().n_labs == 1
