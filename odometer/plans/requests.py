"""Jobs over scoring requests and lab measurements.

Inputs: ``score_requests`` (versioned by requested_at; resent requests keep
their id), ``mpg_measurements`` and, for scoring, the model fitted by the
training job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odometer.columns import CATEGORY, FEATURES, PREDICTION, REQUEST_KEY, REQUEST_TIME
from odometer.functions.values import all_present, utc_date, utc_month
from odometer.operators import model as mdl
from odometer.operators.evaluation import evaluate
from odometer.operators.upsert import ROWS_PER_BUCKET, append_distinct, upsert_latest
from odometer.operators.versions import distinct_versions, latest_versions
from odometer.plans.prepare import prepare
from odometer.plans.specs import cleaned_rows
from odometer.sources.tables import read_table


def requests_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "score_requests")


def latest_request_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's latest version, as stored, with the number of distinct versions it had."""
    return latest_versions(requests_table(spark, folder), REQUEST_KEY, REQUEST_TIME, count_as="n_versions")


def unseen_origin_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Current requests whose Origin is null or absent from the cleaned training data, with the reason.

    An anti-join against the distinct cleaned Origin values keeps both cases:
    a null Origin matches nothing.
    """
    requests = requests_table(spark, folder).select(REQUEST_KEY, REQUEST_TIME, CATEGORY)
    current = latest_versions(requests, REQUEST_KEY, REQUEST_TIME)
    known = cleaned_rows(spark, folder).select(CATEGORY).distinct()
    return current.join(known, CATEGORY, "left_anti").select(
        REQUEST_KEY,
        CATEGORY,
        F.when(F.col(CATEGORY).isNull(), F.lit("null")).otherwise(F.lit("unseen")).alias("reason"),
    )


def measurement_consensus(spark: SparkSession, folder: str) -> DataFrame:
    """One row per measured request: measurements, distinct labs (case and surrounding white space ignored), MPG summary."""
    measured = read_table(spark, folder, "mpg_measurements").filter(F.col("measured_mpg").isNotNull())
    per_request = measured.groupBy(REQUEST_KEY).agg(
        F.count(F.lit(1)).alias("n_measurements"),
        F.count_distinct(F.lower(F.regexp_replace("lab_code", r"(?U)^\s+|\s+$", ""))).alias("n_labs"),
        F.avg("measured_mpg").alias("mean_mpg"),
        F.min("measured_mpg").alias("min_mpg"),
        F.max("measured_mpg").alias("max_mpg"),
        F.max("measured_at").alias("last_measured_at"),
    )
    known = requests_table(spark, folder).select(REQUEST_KEY).distinct().withColumn("_known", F.lit(True))
    return per_request.join(known, REQUEST_KEY, "left").select(
        *per_request.columns, F.coalesce(F.col("_known"), F.lit(False)).alias("has_request")
    )


def request_volume_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: versions, distinct requests, resent versions and versions lacking a feature.

    A version is resent when it is not its request's earliest. Rather than
    ranking each request's versions (which would gather a request's versions
    in one task), the day's earliest versions are counted from a per-request
    minimum and subtracted from the day's versions.
    """
    raw = requests_table(spark, folder)
    # Both branches read the same columns of the distinct versions, so they share one shuffle.
    versions = distinct_versions(
        raw.select(REQUEST_KEY, REQUEST_TIME, (~all_present(raw, FEATURES)).alias("_incomplete")),
        REQUEST_KEY,
        REQUEST_TIME,
    )
    per_day = (
        versions.withColumn("day", utc_date(F.col(REQUEST_TIME)))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("n_versions"),
            F.count_distinct(REQUEST_KEY).alias("n_requests"),
            F.count_if(F.col("_incomplete")).alias("n_incomplete"),
        )
    )
    firsts = (
        versions.groupBy(REQUEST_KEY)
        .agg(F.min(F.struct(REQUEST_TIME, "_incomplete")).alias("_first"))
        .groupBy(utc_date(F.col(f"_first.{REQUEST_TIME}")).alias("day"))
        .agg(F.count(F.lit(1)).alias("_n_first"))
    )
    return per_day.join(firsts, "day", "left").select(
        "day",
        "n_versions",
        "n_requests",
        (F.col("n_versions") - F.coalesce(F.col("_n_first"), F.lit(0))).alias("n_resent"),
        "n_incomplete",
    )


def score_versions(fitted, versions: DataFrame) -> DataFrame:
    """request_id, requested_at and prediction (null when a feature is null or NaN) of each version."""
    return mdl.score(fitted, versions, with_index=False).select(REQUEST_KEY, REQUEST_TIME, PREDICTION)


def predictions_of(table: DataFrame) -> DataFrame:
    """The scored requests of a predictions table (incomplete latest versions hide older ones)."""
    return table.filter(F.col(PREDICTION).isNotNull()).select(REQUEST_KEY, REQUEST_TIME, PREDICTION)


def quarantined_of(table: DataFrame) -> DataFrame:
    """The request versions of a quarantine table that lack a feature, with their features as stored."""
    return table.select(REQUEST_KEY, REQUEST_TIME, *FEATURES)


def lacking_features(requests: DataFrame) -> DataFrame:
    """The rows of ``requests`` in which a feature is null or NaN."""
    return requests.filter(~all_present(requests, FEATURES))


def incomplete_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct request version that cannot be scored because a feature is null or NaN."""
    return quarantined_of(distinct_versions(lacking_features(requests_table(spark, folder)), REQUEST_KEY, REQUEST_TIME))


def upsert_predictions(
    fitted, requests: DataFrame, table_path: str, quarantine_path: str, rows_per_bucket: int = ROWS_PER_BUCKET, quarantine_all: bool = False
) -> None:
    """Score the latest version of each request and upsert it into the predictions table.

    A latest version lacking a feature is stored without a prediction, hiding
    any older prediction of that request, and goes to the quarantine table
    (with ``quarantine_all``, every incomplete version does).
    """
    if quarantine_all:
        # Copies of a version are equal, so only incomplete rows need to be compared, and scoring needs no other columns.
        incomplete = distinct_versions(lacking_features(requests), REQUEST_KEY, REQUEST_TIME)
        latest = latest_versions(requests.select(REQUEST_KEY, REQUEST_TIME, *mdl.feature_names(fitted)), REQUEST_KEY, REQUEST_TIME)
    else:
        latest = latest_versions(requests, REQUEST_KEY, REQUEST_TIME)
        incomplete = lacking_features(latest)
    append_distinct(incomplete, quarantine_path, [REQUEST_KEY, REQUEST_TIME])
    upsert_latest(score_versions(fitted, latest), table_path, REQUEST_KEY, REQUEST_TIME, [PREDICTION], rows_per_bucket)


def score_requests_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions of every request's latest complete version, upserted by request_id."""
    run = prepare(spark, folder, "score_requests_upsert")
    table = f"{run.run}/predictions"
    upsert_predictions(run.model, requests_table(spark, folder), table, f"{run.run}/quarantine")
    return predictions_of(spark.read.parquet(table))


def measured_model_monitoring(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC month of measurement: pairs of (measured MPG, prediction) and their mse, mae and r2."""
    predictions = score_requests_upsert(spark, folder)
    measured = (
        read_table(spark, folder, "mpg_measurements")
        .filter(F.col("measured_mpg").isNotNull())
        .select(REQUEST_KEY, "measured_mpg", "measured_at")
    )
    pairs = measured.join(predictions, REQUEST_KEY, "inner").withColumn("month", utc_month(F.col("measured_at")))
    metrics = evaluate(pairs, label="measured_mpg", by=["month"])
    return metrics.select("month", F.col("n_rows").alias("n_pairs"), "mse", "mae", "r2")


# ---------------------------------------------------------------------------
# Expected results as SQL (DuckDB dialect, tables as views under their names).

_FEATURES_PRESENT_SQL = " AND ".join(
    f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if c in ("Engine_Disp", "Accelerate") else "") for c in FEATURES
)

LATEST_REQUEST_VERSIONS_SQL = """
WITH v AS (SELECT DISTINCT ON (request_id, requested_at) * FROM score_requests),
     n AS (SELECT request_id, COUNT(*) AS n_versions FROM v GROUP BY request_id),
     l AS (SELECT * FROM v QUALIFY ROW_NUMBER() OVER (PARTITION BY request_id ORDER BY requested_at DESC) = 1)
SELECT l.*, n.n_versions FROM l JOIN n USING (request_id)
"""

UNSEEN_ORIGIN_REQUESTS_SQL = f"""
WITH l AS (SELECT request_id, Origin FROM score_requests
           QUALIFY ROW_NUMBER() OVER (PARTITION BY request_id ORDER BY requested_at DESC) = 1),
     known AS (SELECT DISTINCT Origin FROM spec_records WHERE {" AND ".join(
         f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if c in ("MPG", "Engine_Disp", "Accelerate") else "")
         for c in ["MPG", *FEATURES, "Origin", "car_name"])})
SELECT request_id, Origin, CASE WHEN Origin IS NULL THEN 'null' ELSE 'unseen' END AS reason
FROM l WHERE Origin IS NULL OR Origin NOT IN (SELECT Origin FROM known)
"""

MEASUREMENT_CONSENSUS_SQL = """
SELECT m.request_id, COUNT(*) AS n_measurements, COUNT(DISTINCT lower(regexp_replace(lab_code, '^\\s+|\\s+$', '', 'g'))) AS n_labs,
       AVG(measured_mpg) AS mean_mpg, MIN(measured_mpg) AS min_mpg, MAX(measured_mpg) AS max_mpg,
       MAX(measured_at) AS last_measured_at,
       bool_or(r.request_id IS NOT NULL) AS has_request
FROM mpg_measurements m
LEFT JOIN (SELECT DISTINCT request_id FROM score_requests) r ON r.request_id = m.request_id
WHERE measured_mpg IS NOT NULL
GROUP BY m.request_id
"""

INCOMPLETE_VERSIONS_SQL = f"""
SELECT DISTINCT ON (request_id, requested_at) request_id, requested_at, {", ".join(FEATURES)}
FROM score_requests WHERE NOT ({_FEATURES_PRESENT_SQL})
"""

REQUEST_VOLUME_DAILY_SQL = f"""
WITH v AS (SELECT DISTINCT ON (request_id, requested_at) * FROM score_requests),
     f AS (SELECT request_id, MIN(requested_at) AS first_at FROM v GROUP BY request_id)
SELECT CAST(v.requested_at AT TIME ZONE 'UTC' AS DATE) AS day,
       COUNT(*) AS n_versions,
       COUNT(DISTINCT v.request_id) AS n_requests,
       COUNT(*) FILTER (WHERE v.requested_at > f.first_at) AS n_resent,
       COUNT(*) FILTER (WHERE NOT ({_FEATURES_PRESENT_SQL})) AS n_incomplete
FROM v JOIN f USING (request_id)
GROUP BY 1
"""
