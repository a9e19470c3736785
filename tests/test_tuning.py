"""Cross-validation, the L1 path, monthly refits and the streamed model, against NumPy over the same rows."""

from __future__ import annotations

import numpy as np
import pytest

from odometer.columns import CONTENT, FEATURES, LABEL
from odometer.plans import streams, tuning, upkeep
from odometer.streaming.common import StreamSource
from odometer.streaming.refit import current_model, run_model_refit
from tests import plain
from tests.conftest import ODD, SMALL

FOLDERS = pytest.mark.parametrize("folder", [SMALL, ODD], ids=["sf0.001", "odd"])


@FOLDERS
def test_ten_folds_choose_one_setting(spark, folder):
    rows, want = plain.cleaned(folder), {}
    for config in plain.table(folder, "fit_configs").itertuples():
        features, errors = list(config.feature_cols), []
        for fold in range(10):
            held = rows.bucket % 10 == fold
            model = plain.fit(rows[~held], features, config.reg_param)
            errors.append(((rows[held].MPG - plain.predict(rows[held], model, features)) ** 2).mean())
        want[config.config_id] = (config.reg_param, len(features), np.mean(errors), np.std(errors, ddof=1))
    got = {r.config_id: r for r in tuning.penalty_cross_validation(spark, folder).collect()}
    assert set(got) == set(want)
    assert all(tuple(got[k])[1:5] == pytest.approx(want[k], rel=1e-7) for k in want)
    assert [k for k in got if got[k].is_best] == [min(want, key=lambda k: (want[k][2], k))]


@FOLDERS
def test_every_step_of_the_path_is_a_minimum(spark, folder):
    train, _ = plain.sides(folder)
    data = train[[LABEL, *FEATURES]].to_numpy(float)
    sd = data.std(axis=0)
    corr = np.corrcoef(data.T)
    got = tuning.elastic_net_path(spark, folder).toPandas()
    assert got.columns.tolist() == ["step", "penalty", "feature", "coefficient"] and len(got) == 30 * len(FEATURES)
    for step, rows in got.groupby("step"):
        penalty = sd[0] * abs(corr[0, 1:]).max() / 10 ** (step / 10)
        assert rows.penalty.to_numpy() == pytest.approx(np.full(len(FEATURES), penalty))
        b = rows.set_index("feature").coefficient[FEATURES].to_numpy() * sd[1:] / sd[0]
        slope = corr[0, 1:] - corr[1:, 1:] @ b  # equals the penalty's share where b is not 0, and stays below it elsewhere
        assert np.all(abs(slope) <= penalty / sd[0] + 1e-7) and np.allclose(slope[b != 0], np.sign(b[b != 0]) * penalty / sd[0], atol=1e-7)


@FOLDERS
def test_each_month_is_predicted_from_the_months_before(spark, folder):
    raw = plain.table(folder, "spec_records").dropna(subset=CONTENT)
    first = raw.groupby(CONTENT).loaded_at.min().reset_index()
    month = first.loaded_at.dt.strftime("%Y-%m-01")
    want = []
    for m in sorted(set(month))[1:]:
        new, frozen = first[month == m], plain.fit(first[month == min(month)])
        error = new.MPG - plain.predict(new, plain.fit(first[month < m]))
        want.append((m, (month < m).sum(), len(new), (error**2).mean(), abs(error).mean(), 1 - (error**2).mean() / new.MPG.var(ddof=0), ((new.MPG - plain.predict(new, frozen)) ** 2).mean()))
    got = upkeep.monthly_retrain_backtest(spark, folder)
    assert got.columns == ["month", "n_train", "n_test", "mse", "mae", "r2", "frozen_mse"]
    rows = sorted(got.collect())
    assert [str(r.month) for r in rows] == [w[0] for w in want] and len(rows) > 3
    assert all(tuple(r)[1:] == pytest.approx(w[1:], rel=1e-7) for r, w in zip(rows, want))
    assert rows[0].mse == pytest.approx(rows[0].frozen_mse)


def test_streamed_model_is_that_of_all_rows(spark, scratch):
    rows = plain.cleaned(SMALL)
    want = dict(zip([*FEATURES, "intercept"], plain.fit(rows)))
    raw = spark.read.parquet(f"{SMALL}/spec_records.parquet")
    source = StreamSource(f"{scratch}/landing/*", raw.schema, max_files_per_trigger=2)
    parts = raw.randomSplit([0.3, 0.7], 5)
    for i, part in enumerate([*parts, parts[0]]):  # a stop after each part; the last delivers rows again
        part.repartition(3).write.parquet(f"{scratch}/landing/part-{i}")
        run_model_refit(spark, source, f"{scratch}/models", f"{scratch}/checkpoint")
    for model in (current_model(spark, f"{scratch}/models"), streams.streaming_model_refit(spark, SMALL)):
        found = model.collect()
        assert {r.term: r.coefficient for r in found} == pytest.approx(want, rel=1e-6)
        assert sorted((r.position, r.n_rows) for r in found) == [(i, len(rows)) for i in range(7)]
    assert spark.read.parquet(f"{scratch}/models").select("batch_id").distinct().count() >= 5
