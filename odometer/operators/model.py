"""The MPG model: a four-stage Spark ML pipeline and what it learned.

Stages, fitted on training rows only:
    0 StringIndexer   Origin -> OriginIndex (by falling frequency; not a feature)
    1 VectorAssembler the six numeric features -> features
    2 StandardScaler  features / sample std -> scaledFeatures (no centring)
    3 LinearRegression ridge (L2) least squares with intercept on scaledFeatures

Fitting is Spark ML's distributed work: the indexer is a grouped count, the
scaler one summary pass, and the regression's normal-equation solver a tree
aggregation of the k x k Gram matrix; only k x k numbers reach the driver.
The fitted ``PipelineModel`` is saved and loaded with Spark ML's own format,
so any Spark job can score with it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, StandardScalerModel, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odometer.columns import CATEGORY, FEATURES, INDEX_OUT, LABEL, PREDICTION, REG_PARAM, SCALED_OUT, VECTOR_OUT
from odometer.functions.values import all_present


def build_pipeline(
    label: str = LABEL,
    features: Sequence[str] = FEATURES,
    category: str | None = CATEGORY,
    reg_param: float = REG_PARAM,
    solver: str = "auto",
    max_iter: int = 100,
    tol: float = 1e-6,
) -> Pipeline:
    """The unfitted four-stage pipeline (index, assemble, scale, ridge)."""
    stages = []
    if category is not None:
        stages.append(StringIndexer(inputCol=category, outputCol=INDEX_OUT))
    stages += [
        VectorAssembler(inputCols=list(features), outputCol=VECTOR_OUT),
        StandardScaler(inputCol=VECTOR_OUT, outputCol=SCALED_OUT, withMean=False, withStd=True),
        LinearRegression(
            featuresCol=SCALED_OUT,
            labelCol=label,
            predictionCol=PREDICTION,
            regParam=reg_param,
            elasticNetParam=0.0,
            solver=solver,
            maxIter=max_iter,
            tol=tol,
        ),
    ]
    return Pipeline(stages=stages)


def fit_pipeline(
    train: DataFrame,
    label: str = LABEL,
    features: Sequence[str] = FEATURES,
    category: str | None = CATEGORY,
    persist: bool = True,
    **options,
) -> PipelineModel:
    """Fit the pipeline on the training rows (see ``build_pipeline`` for ``options``).

    The stages read the training rows several times (indexer counts, scaler
    summary, regression statistics). With ``persist`` the needed columns are
    kept (memory, spilling to disk) for the duration of the fit and released
    after it, instead of being re-read and re-filtered from storage each pass.
    """
    pipeline = build_pipeline(label=label, features=features, category=category, **options)
    if not persist:
        return pipeline.fit(train)
    needed = [label, *features] + ([category] if category is not None else [])
    rows = train.select(*needed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return pipeline.fit(rows)
    finally:
        rows.unpersist()


def save_model(model: PipelineModel, path: str) -> None:
    """Save the fitted pipeline to ``path``, replacing what is there."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a fitted pipeline saved with ``save_model``."""
    return PipelineModel.load(path)


def _stage(model: PipelineModel, kind: type):
    for stage in model.stages:
        if isinstance(stage, kind):
            return stage
    return None


def indexer_of(model: PipelineModel) -> StringIndexerModel | None:
    return _stage(model, StringIndexerModel)


def assembler_of(model: PipelineModel) -> VectorAssembler:
    return _stage(model, VectorAssembler)


def scaler_of(model: PipelineModel) -> StandardScalerModel:
    return _stage(model, StandardScalerModel)


def regression_of(model: PipelineModel) -> LinearRegressionModel:
    return _stage(model, LinearRegressionModel)


def feature_names(model: PipelineModel) -> list[str]:
    """Feature names in the order the assembler packs them."""
    return list(assembler_of(model).getInputCols())


def raw_coefficients(model: PipelineModel) -> tuple[list[float], float]:
    """Per-raw-unit coefficients beta_j and the intercept.

    The regression is fitted on features divided by their sample standard
    deviation s_j, so beta_j = coefficient_j / s_j (0 for a constant feature).
    """
    scaled = regression_of(model).coefficients.toArray()
    std = scaler_of(model).std.toArray()
    beta = [float(c / s) if s != 0 else 0.0 for c, s in zip(scaled, std)]
    return beta, float(regression_of(model).intercept)


def prediction_expr(features: Sequence[str], beta: Sequence[float], intercept: float) -> Column:
    """intercept + sum beta_j * x_j as a column expression (stays inside generated code)."""
    total = F.lit(float(intercept))
    for name, b in zip(features, beta):
        total = total + F.lit(float(b)) * F.col(name).cast("double")
    return total


def scoring_model(model: PipelineModel, with_index: bool = True) -> PipelineModel:
    """A copy of ``model`` that scores rows the fitted stages would reject.

    The indexer keeps null and unseen categories (in an extra bucket) and the
    assembler keeps null features (as NaN); ``score`` then turns both into
    nulls. The saved model itself keeps its strict settings. Without
    ``with_index`` the indexer, which the prediction does not use, is left out.
    """
    stages = []
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel) and not with_index:
            continue
        if isinstance(stage, (StringIndexerModel, VectorAssembler)):
            stage = stage.copy({stage.handleInvalid: "keep"})
        stages.append(stage)
    return PipelineModel(stages)


def score(model: PipelineModel, df: DataFrame, keep_vectors: bool = False, with_index: bool = True) -> DataFrame:
    """Apply the fitted pipeline: add OriginIndex (unless ``with_index`` is off) and prediction.

    OriginIndex is null for a category the training rows lacked, and the
    prediction is null when a feature is null or NaN; neither stops the other
    rows. Scoring is a projection - no shuffle, no Python.
    """
    features = feature_names(model)
    indexer = indexer_of(model) if with_index else None
    out = scoring_model(model, with_index).transform(df)
    if indexer is not None:
        n_labels = len(indexer.labelsArray[0])
        out = out.withColumn(INDEX_OUT, F.when(F.col(INDEX_OUT) < F.lit(float(n_labels)), F.col(INDEX_OUT)))
    out = out.withColumn(PREDICTION, F.when(all_present(df, features), F.col(PREDICTION)))
    if not keep_vectors:
        out = out.drop(VECTOR_OUT, SCALED_OUT)
    return out


def learned_values(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Every learned value of the fitted pipeline as rows (stage, kind, item, value).

    Stage 0 gives each category's index, stage 1 each feature's position,
    stage 2 each feature's standard deviation, stage 3 each coefficient on
    scaled features and the intercept. These are model-sized values held by
    the fitted model on the driver.
    """
    rows: list[tuple[int, str, str, float]] = []
    position = 0
    indexer = indexer_of(model)
    if indexer is not None:
        rows += [(position, "index", label, float(i)) for i, label in enumerate(indexer.labelsArray[0])]
        position += 1
    features = feature_names(model)
    rows += [(position, "assemble", name, float(i)) for i, name in enumerate(features)]
    rows += [(position + 1, "scale", name, float(s)) for name, s in zip(features, scaler_of(model).std.toArray())]
    regression = regression_of(model)
    rows += [(position + 2, "ridge", name, float(c)) for name, c in zip(features, regression.coefficients.toArray())]
    rows.append((position + 2, "ridge", "intercept", float(regression.intercept)))
    return spark.createDataFrame(rows, "stage int, kind string, item string, value double")


def coefficient_rows(spark: SparkSession, features: Sequence[str], beta: Sequence[float], intercept: float) -> DataFrame:
    """Coefficient report rows: position 0 'intercept', then one row per feature, in order."""
    rows = [(0, "intercept", float(intercept))] + [(i + 1, n, float(b)) for i, (n, b) in enumerate(zip(features, beta))]
    return spark.createDataFrame(rows, "position int, term string, coefficient double")


_KINDS = {
    "StringIndexerModel": "index",
    "VectorAssembler": "assemble",
    "StandardScalerModel": "scale",
    "LinearRegressionModel": "ridge",
}


def saved_params(spark: SparkSession, model_path: str) -> DataFrame:
    """The recorded parameters of a saved pipeline, one row per (stage, param).

    Spark ML writes each stage's parameters as one JSON line under
    ``stages/<i>_<uid>/metadata``; they are read with Spark's JSON reader.
    Values set explicitly (``paramMap``) win over defaults
    (``defaultParamMap``); lists are joined by ','.
    """
    meta = spark.read.json(f"{model_path}/stages/*/metadata").withColumn(
        "stage", F.regexp_extract(F.input_file_name(), r"/stages/(\d+)_", 1).cast("int")
    )
    kind = F.lit(None).cast("string")
    for cls, name in _KINDS.items():
        kind = F.when(F.col("class").endswith("." + cls), F.lit(name)).otherwise(kind)

    def fields(struct: str) -> list[str]:
        if struct not in meta.columns:
            return []
        return [f.name for f in meta.schema[struct].dataType.fields]

    def as_text(path: str) -> Column:
        dtype = meta.schema[path.split(".")[0]].dataType[path.split(".")[1]].dataType.simpleString()
        return F.array_join(F.col(path), ",") if dtype.startswith("array") else F.col(path).cast("string")

    names = sorted(set(fields("paramMap")) | set(fields("defaultParamMap")))
    entries = []
    for name in names:
        explicit = as_text(f"paramMap.{name}") if name in fields("paramMap") else F.lit(None).cast("string")
        default = as_text(f"defaultParamMap.{name}") if name in fields("defaultParamMap") else F.lit(None).cast("string")
        entries.append(F.struct(F.lit(name).alias("param"), F.coalesce(explicit, default).alias("value")))
    return (
        meta.select("stage", kind.alias("kind"), F.explode(F.array(*entries)).alias("p"))
        .select("stage", "kind", "p.param", "p.value")
        .filter(F.col("value").isNotNull())
    )


def intercept_of(model: PipelineModel) -> float:
    """The fitted intercept (in label units)."""
    return float(regression_of(model).intercept)
