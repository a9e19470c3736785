"""The training job and its parts: split, index, assemble, scale, fit, score, evaluate.

Every job here starts from the same steps (``prepare``): clean spec_records,
split the cleaned rows about 70/30 with seed 42, write the split once, and -
where the job needs it - fit the four-stage pipeline on the training side.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odometer.functions.metrics import regression_metric_columns
from odometer.columns import CATEGORY, CONTENT, FEATURES, INDEX_OUT, LABEL, PREDICTION, REG_PARAM, SCALED_OUT, VECTOR_OUT
from odometer.operators import evaluation, model as mdl, profiling, ridge
from odometer.operators.splitting import split_balance
from odometer.plans.prepare import HASH_KEY, prepare
from odometer.plans.ridge_sql import hash_side_sql, ridge_report_sql
from odometer.plans.specs import CLEANED_ROWS_SQL, cleaned_rows
from odometer.sources.tables import read_table

CANONICAL_ORIGINS = ["American", "Japanese", "European"]


def train_evaluate_model(spark: SparkSession, folder: str) -> DataFrame:
    """The training job: n_train, n_test, test mse, mae and r2, and the intercept.

    The split assignment is written and the fitted pipeline is saved in the
    run folder for scoring.
    """
    run = prepare(spark, folder, "train_evaluate_model", save=True)
    return evaluation.split_report(run.split, run.model)


def train_evaluate_hash_split(spark: SparkSession, folder: str) -> DataFrame:
    """The training job on the repeatable hash split (key Cylinders|Horsepower|Weight|Year, seed 42)."""
    run = prepare(spark, folder, "train_evaluate_hash_split", split="hash")
    return evaluation.split_report(run.split, run.model)


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned row with ``is_train`` (about 70% true, seed 42), as written."""
    return prepare(spark, folder, "train_test_split", fit=False).split


def split_balance_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Per Origin value: training and test rows of the written split and the training share."""
    return split_balance(prepare(spark, folder, "split_balance_by_origin", fit=False).split, CATEGORY)


def train_feature_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, population and sample deviation, min and max of label and features over training rows."""
    train = prepare(spark, folder, "train_feature_stats", fit=False).train
    columns = [LABEL, *FEATURES]
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.avg(x).alias(f"_mean{i}"),
            F.stddev_pop(x).alias(f"_sdp{i}"),
            F.stddev_samp(x).alias(f"_sds{i}"),
            F.min(x).alias(f"_min{i}"),
            F.max(x).alias(f"_max{i}"),
        ]
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("_n").alias("n_rows"),
            F.col(f"_mean{i}").alias("mean"),
            F.col(f"_sdp{i}").alias("stddev_pop"),
            F.col(f"_sds{i}").alias("stddev_samp"),
            F.col(f"_min{i}").alias("min_value"),
            F.col(f"_max{i}").alias("max_value"),
        )
        for i, c in enumerate(columns)
    ]
    return train.agg(*aggs).select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def string_index(spark: SparkSession, folder: str) -> DataFrame:
    """Origin values of the training rows with their counts and index (most frequent = 0.0)."""
    train = prepare(spark, folder, "string_index", fit=False).train
    counts = profiling.group_count(train, CATEGORY)
    # Most frequent first, ties by value: the order the fitted indexer numbers them in.
    ranked = profiling.rank_categories(counts, CATEGORY)
    return ranked.select(
        CATEGORY,
        F.col("count").alias("n_rows"),
        (F.col("rank") - 1).cast("double").alias("origin_index"),
    )


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned row with ``features``: the six features as an array of doubles, in order."""
    cleaned = cleaned_rows(spark, folder)
    assembled = VectorAssembler(inputCols=FEATURES, outputCol=VECTOR_OUT).transform(cleaned)
    return assembled.select(*CONTENT, vector_to_array(VECTOR_OUT).alias("features"))


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned row with ``scaled_features``: features divided by their training sample deviation."""
    run = prepare(spark, folder, "standard_scale", fit=False)
    # Only the assembler and the scaler are needed: one summary pass over the training rows.
    stages = mdl.build_pipeline().getStages()[1:3]
    scaled = Pipeline(stages=stages).fit(run.train).transform(run.cleaned)
    return scaled.select(*CONTENT, vector_to_array(SCALED_OUT).alias("scaled_features"))


def ridge_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Intercept and per-raw-unit coefficients of the ridge fit (penalty 0.01) on the training rows."""
    run = prepare(spark, folder, "ridge_fit")
    beta, intercept = mdl.raw_coefficients(run.model)
    return mdl.coefficient_rows(spark, mdl.feature_names(run.model), beta, intercept)


def iterative_ridge_fit(spark: SparkSession, folder: str) -> DataFrame:
    """The same ridge fit by L-BFGS iterations (at most 100 passes, tolerance 1e-6)."""
    run = prepare(spark, folder, "iterative_ridge_fit", fit=False)
    fitted = mdl.fit_pipeline(run.train, solver="l-bfgs", max_iter=100, tol=1e-6)
    beta, intercept = mdl.raw_coefficients(fitted)
    return mdl.coefficient_rows(spark, mdl.feature_names(fitted), beta, intercept)


def stages_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Every learned value of the fitted four-stage pipeline, as (stage, kind, item, value) rows."""
    return mdl.learned_values(spark, prepare(spark, folder, "stages_fit").model)


def feature_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """The printed coefficient report: coefficients on scaled features (4 decimals) and the intercept (2)."""
    fitted = prepare(spark, folder, "feature_coefficients").model
    regression = mdl.regression_of(fitted)
    rows = mdl.coefficient_rows(
        spark, mdl.feature_names(fitted), list(regression.coefficients.toArray()), regression.intercept
    )
    digits = F.when(F.col("position") == 0, F.round("coefficient", 2)).otherwise(F.round("coefficient", 4))
    return rows.withColumn("coefficient", digits)


def batch_score(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned row with its Origin index (null if unseen in training) and predicted MPG."""
    run = prepare(spark, folder, "batch_score")
    scored = mdl.score(run.model, run.cleaned)
    return scored.select(*CONTENT, F.col(INDEX_OUT).alias("origin_index"), PREDICTION)


def _scored_test(job: str, spark: SparkSession, folder: str) -> DataFrame:
    run = prepare(spark, folder, job)
    return mdl.score(run.model, run.test)


def eval_mse(spark: SparkSession, folder: str) -> DataFrame:
    """n_rows and mean squared error on the test rows."""
    return evaluation.evaluate(_scored_test("eval_mse", spark, folder), metrics=("n_rows", "mse"))


def eval_mae(spark: SparkSession, folder: str) -> DataFrame:
    """n_rows and mean absolute error on the test rows."""
    return evaluation.evaluate(_scored_test("eval_mae", spark, folder), metrics=("n_rows", "mae"))


def eval_r2(spark: SparkSession, folder: str) -> DataFrame:
    """n_rows and coefficient of determination on the test rows (mean of the test labels)."""
    return evaluation.evaluate(_scored_test("eval_r2", spark, folder), metrics=("n_rows", "r2"))


def evaluation_report(spark: SparkSession, folder: str) -> DataFrame:
    """n_rows, mse, mae, r2 and intercept, rounded to 2 decimals, from one pass over the scored test rows."""
    run = prepare(spark, folder, "evaluation_report")
    metrics = evaluation.evaluate(mdl.score(run.model, run.test))
    report = metrics.withColumn("intercept", F.lit(mdl.intercept_of(run.model)))
    return evaluation.rounded(report, ["mse", "mae", "r2", "intercept"], 2)


def test_metrics_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Test-row metrics per exact Origin value."""
    return evaluation.evaluate(_scored_test("test_metrics_by_origin", spark, folder), by=[CATEGORY]).select(
        CATEGORY, "n_rows", "mse", "mae", "r2"
    )


def residual_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows whose |MPG - prediction| exceeds three root-mean-square errors."""
    scored = _scored_test("residual_outliers", spark, folder).select(*CONTENT, PREDICTION)
    mse = evaluation.evaluate(scored, metrics=("mse",)).first()["mse"]
    residual = F.col(LABEL) - F.col(PREDICTION)
    limit = 3.0 * float(mse) ** 0.5 if mse is not None else float("inf")
    return scored.withColumn("residual", residual).filter(F.abs(F.col("residual")) > F.lit(limit))


def approx_abs_error_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 50%, 90% and 99% quantiles of the absolute test error."""
    return evaluation.abs_error_quantiles(_scored_test("approx_abs_error_quantiles", spark, folder), [0.5, 0.9, 0.99])


def per_origin_fit(spark: SparkSession, folder: str) -> DataFrame:
    """One ridge fit per canonical Origin on its training rows: n_train, intercept, coefficients."""
    train = prepare(spark, folder, "per_origin_fit", fit=False).train
    canonical = train.filter(F.col(CATEGORY).isin(CANONICAL_ORIGINS))
    return ridge.grouped_ridge(canonical, [CATEGORY], LABEL, FEATURES, REG_PARAM, min_rows=2)


def fit_config_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """One ridge model per row of fit_configs on a shared split: test metrics and intercept per config.

    The configurations are a small fixed table read to the driver. All fits
    come from one moment aggregation over the training rows (covering the
    union of the configs' columns), and all configs are evaluated in one pass
    over the test rows, with one prediction column per config.
    """
    configs = read_table(spark, folder, "fit_configs").orderBy("config_id").collect()
    run = prepare(spark, folder, "fit_config_sweep", fit=False)
    n_train, n_test = evaluation.side_counts(run.split)
    columns: list[str] = []
    for c in configs:
        for name in [c["label_col"], *c["feature_cols"]]:
            if name not in columns:
                columns.append(name)
    record = run.train.agg(*ridge.moment_columns(columns)).first().asDict()
    _, mean, cov = ridge.moments_from_record(record, len(columns))
    predictions = []
    metric_aggs = []
    meta = []
    for c in configs:
        cid = int(c["config_id"])
        feats = list(c["feature_cols"])
        beta, intercept = ridge.solve_ridge(
            mean, cov, columns.index(c["label_col"]), [columns.index(f) for f in feats], float(c["reg_param"])
        )
        name = f"_p{cid}"
        predictions.append(mdl.prediction_expr(feats, beta, intercept).alias(name))
        m = regression_metric_columns(c["label_col"], name)
        metric_aggs += [m["mse"].alias(f"_mse{cid}"), m["mae"].alias(f"_mae{cid}"), m["r2"].alias(f"_r2{cid}")]
        meta.append((cid, float(c["reg_param"]), len(feats), intercept))
    labels = sorted({c["label_col"] for c in configs})
    metrics = run.test.select(*labels, *predictions).agg(*metric_aggs)
    rows = [
        F.struct(
            F.lit(cid).cast("int").alias("config_id"),
            F.lit(reg).alias("reg_param"),
            F.lit(k).cast("int").alias("n_features"),
            F.lit(n_train).cast("bigint").alias("n_train"),
            F.lit(n_test).cast("bigint").alias("n_test"),
            F.col(f"_mse{cid}").alias("mse"),
            F.col(f"_mae{cid}").alias("mae"),
            F.col(f"_r2{cid}").alias("r2"),
            F.lit(intercept).alias("intercept"),
        )
        for cid, reg, k, intercept in meta
    ]
    return metrics.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


# Expected results as SQL (DuckDB dialect): the training job on the hash split, stated
# declaratively (cleaned rows, MD5 side, closed-form ridge, test metrics).
HASH_SPLIT_REPORT_SQL = ridge_report_sql(CLEANED_ROWS_SQL, LABEL, FEATURES, hash_side_sql(HASH_KEY))
