"""Jobs over the raw specification rows: cleaning, profiling and load audits.

Input: ``spec_records`` in the data folder. The cleaned table keeps the nine
content columns, one row per distinct combination with no null or NaN; load
metadata (source_file, loaded_at) is not kept.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odometer.columns import CATEGORY, CONTENT, FEATURES, LABEL
from odometer.functions.values import all_present, utc_date
from odometer.operators import cleaning, profiling
from odometer.plans.prepare import raw_specs, write_cleaned
from odometer.operators.upsert import insert_new_rows
from odometer.sources import tables
from odometer.sources.outputs import latest_output, record_output
from odometer.workspace import run_folder

# Loads at or after this instant (2026-04-01 00:00:00 UTC) are merged into the table built from earlier loads.
MERGE_CUTOFF = datetime(2026, 4, 1, tzinfo=timezone.utc)

NUMERIC = [LABEL, *FEATURES]

# The cleaned table's name in the record of outputs.
CLEANED_TABLE = "cleaned spec_records"


def cleaned_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned rows of spec_records, as a lazy plan (not written)."""
    return cleaning.clean(raw_specs(spark, folder), CONTENT)


def clean_spec_records(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaning job: write the cleaned table as Parquet, record it as the newest, and return the written rows."""
    run = run_folder(spark, "clean_spec_records")
    cleaned = clean_with_profile(raw_specs(spark, folder), run)
    record_output(spark, CLEANED_TABLE, folder, f"{run}/cleaned")
    return cleaned


def latest_cleaned_table(spark: SparkSession, folder: str) -> DataFrame | None:
    """The cleaned table that the cleaning job last wrote for a data folder; None before its first run."""
    path = latest_output(spark, CLEANED_TABLE, folder)
    return spark.read.parquet(path) if path else None


def clean_with_profile(raw: DataFrame, run: str) -> DataFrame:
    """Write ``cleaned``, and the raw rows' ``origin_counts`` and ``cleaning_report``, under ``run``; return cleaned.

    The raw rows are read and shuffled once: all three come from the distinct rows and
    their copies, which stay on the executors' disks until they are written.
    """
    counted = cleaning.counted_rows(raw, CONTENT).persist(StorageLevel.DISK_ONLY)
    try:
        counted.groupBy(CATEGORY).agg(F.sum("copies").alias("count")).write.parquet(f"{run}/origin_counts")
        cleaning.report_of(counted, CONTENT).write.parquet(f"{run}/cleaning_report")
        return tables.write_and_reread(cleaning.drop_nulls(counted.select(*CONTENT)), f"{run}/cleaned")
    finally:
        counted.unpersist()


def cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    """raw_rows, distinct_rows and complete_rows of spec_records, judged on the content columns."""
    return cleaning.cleaning_report(raw_specs(spark, folder), CONTENT)


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """n_rows: every raw row, including repeats and rows with nulls."""
    return profiling.row_count(raw_specs(spark, folder))


def group_count(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows per exact Origin value (null is its own group)."""
    return profiling.group_count(raw_specs(spark, folder), "Origin")


def sort_by_count(spark: SparkSession, folder: str) -> DataFrame:
    """Origin groups ranked by ascending count, ties by Origin (nulls first)."""
    return profiling.sort_by_count(profiling.group_count(raw_specs(spark, folder), "Origin"), "Origin")


def drop_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """One copy of raw rows equal in all eleven columns (reloads differ in loaded_at)."""
    return cleaning.drop_duplicates(raw_specs(spark, folder))


def drop_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows without null in any column and without NaN in any double column; repeats kept."""
    return cleaning.drop_nulls(raw_specs(spark, folder))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first 20 cleaned rows in ascending order of all columns, numbered from 1."""
    return profiling.preview_rows(cleaned_rows(spark, folder), 20)


def parquet_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned rows over a directory holding other data; return what it holds afterwards."""
    target = f"{run_folder(spark, 'parquet_sink')}/cleaned"
    # The directory first holds a different table, which the sink must replace.
    profiling.group_count(raw_specs(spark, folder), "Origin").write.parquet(target)
    tables.parquet_sink(cleaned_rows(spark, folder), target)
    return tables.parquet_scan(spark, target)


def incremental_clean_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned table built from loads before the cutoff, then merged with the cleaned later loads.

    The merge appends the cleaned rows that the table does not hold and
    rewrites nothing.
    """
    table = f"{run_folder(spark, 'incremental_clean_merge')}/cleaned"
    return merge_after_cutoff(raw_specs(spark, folder), table, MERGE_CUTOFF)


def merge_after_cutoff(raw: DataFrame, table: str, cutoff: datetime) -> DataFrame:
    """Write the cleaned rows loaded before ``cutoff`` to ``table``, merge in the later ones, return the table."""
    instant = F.timestamp_seconds(F.lit(int(cutoff.timestamp())))
    before = cleaning.clean(raw.filter(F.col("loaded_at") < instant), CONTENT)
    after = cleaning.clean(raw.filter(F.col("loaded_at") >= instant), CONTENT)
    before.write.parquet(table)
    insert_new_rows(after, table, CONTENT)
    return raw.sparkSession.read.parquet(table)


def parquet_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Schema (position, column_name, data_type) and row count of the written cleaned table."""
    written = write_cleaned(spark, folder, run_folder(spark, "parquet_scan"))
    return tables.schema_report(written)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, NaN, distinct values, range, mean and spread of each numeric raw column."""
    return profiling.column_profile(raw_specs(spark, folder), NUMERIC)


def duplicate_row_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows occurring at least twice (all eleven columns equal), with their copies."""
    return profiling.duplicate_row_groups(raw_specs(spark, folder))


def dropped_rows_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows the cleaning drops for a null or NaN content value, naming those columns."""
    return profiling.dropped_rows_quarantine(raw_specs(spark, folder), CONTENT)


def mpg_by_year_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows per model year and Origin: n_rows and mean, min and max MPG."""
    summary = profiling.summary_by(cleaned_rows(spark, folder), ["Year", "Origin"], LABEL)
    return summary.select(
        "Year",
        "Origin",
        "n_rows",
        F.col("avg_value").alias("avg_mpg"),
        F.col("min_value").alias("min_mpg"),
        F.col("max_value").alias("max_mpg"),
    )


def car_name_top_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 car models with most raw rows, and their share of all raw rows."""
    return profiling.top_counts(raw_specs(spark, folder), "car_name", 20)


def top_models_by_mpg(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 models with the highest mean MPG among models with at least 30 cleaned rows."""
    top = profiling.top_means(cleaned_rows(spark, folder), "car_name", LABEL, 30, 10)
    return top.withColumnRenamed("avg_value", "avg_mpg")


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 1%, 25%, 50%, 75% and 99% quantiles of the label and features of the cleaned rows."""
    return profiling.approx_quantiles(cleaned_rows(spark, folder), NUMERIC, [0.01, 0.25, 0.5, 0.75, 0.99])


def approx_distinct_car_names(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct car models per Origin over the cleaned rows, from a mergeable sketch."""
    return profiling.approx_distinct(cleaned_rows(spark, folder), "Origin", "car_name").withColumnRenamed(
        "n_distinct", "n_models"
    )


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every ordered pair of label and features over the cleaned rows."""
    return profiling.correlation_pairs(cleaned_rows(spark, folder), NUMERIC)


def daily_load_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC load day: distinct loads, raw rows and rows with every content value present."""
    raw = raw_specs(spark, folder)
    return (
        raw.withColumn("day", utc_date(F.col("loaded_at")))
        .groupBy("day")
        .agg(
            F.count_distinct("source_file", "loaded_at").alias("n_loads"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(all_present(raw, CONTENT)).alias("n_complete"),
        )
    )


def streaming_origin_daily_counts_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows per UTC load day and Origin, computed in one batch aggregation."""
    raw = raw_specs(spark, folder)
    return raw.groupBy(utc_date(F.col("loaded_at")).alias("day"), "Origin").agg(F.count(F.lit(1)).alias("n_rows"))


# Accented letters and their plain forms, used to fold Origin spellings together.
ACCENTED = "àáâäãåèéêëìíîïòóôöõùúûüçñÀÁÂÄÃÅÈÉÊËÌÍÎÏÒÓÔÖÕÙÚÛÜÇÑ"
PLAIN = "aaaaaaeeeeiiiiooooouuuucnAAAAAAEEEEIIIIOOOOOUUUUCN"
# The canonical Origin values.
CANONICAL_ORIGINS = ["American", "Japanese", "European"]


def origin_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Each exact Origin spelling of the raw rows, the canonical value it folds to, and its rows.

    A spelling folds to a canonical value when both are equal after trimming
    spaces, dropping accents and ignoring case; canonical is null for values
    that fold to none (and for a null Origin). One grouping by the exact value;
    the folding is a projection over the (few) groups.
    """
    groups = profiling.group_count(raw_specs(spark, folder), "Origin").withColumnRenamed("count", "n_rows")
    folded = F.lower(F.translate(F.trim(F.col("Origin")), ACCENTED, PLAIN))
    canonical = F.lit(None).cast("string")
    for name in CANONICAL_ORIGINS:
        canonical = F.when(folded == F.lit(name.lower()), F.lit(name)).otherwise(canonical)
    return groups.select(
        "Origin",
        canonical.alias("canonical"),
        (F.col("Origin") == canonical).alias("is_canonical"),
        "n_rows",
    )


def redelivered_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Source files loaded more than once: loads, first and last load time, rows over all loads."""
    loads = (
        raw_specs(spark, folder)
        .groupBy("source_file", "loaded_at")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return (
        loads.groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("n_loads"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            F.sum("n_rows").cast("bigint").alias("n_rows"),
        )
        .filter(F.col("n_loads") >= 2)
    )


# ---------------------------------------------------------------------------
# Expected results as SQL (DuckDB dialect, tables as views under their names): what the
# jobs above return, stated declaratively; the tests compare the two.

_CONTENT_LIST = ", ".join(CONTENT)


def _present_sql(columns, doubles=("MPG", "Engine_Disp", "Accelerate")) -> str:
    parts = []
    for c in columns:
        parts.append(f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if c in doubles else ""))
    return " AND ".join(parts)


COMPLETE_CONTENT_SQL = _present_sql(CONTENT)

CLEANED_ROWS_SQL = f"SELECT DISTINCT {_CONTENT_LIST} FROM spec_records WHERE {COMPLETE_CONTENT_SQL}"

ROW_COUNT_SQL = "SELECT CAST(COUNT(*) AS BIGINT) AS n_rows FROM spec_records"

GROUP_COUNT_SQL = "SELECT Origin, COUNT(*) AS count FROM spec_records GROUP BY Origin"

SORT_BY_COUNT_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY count, Origin NULLS FIRST) AS INTEGER) AS rank, Origin, count
FROM (SELECT Origin, COUNT(*) AS count FROM spec_records GROUP BY Origin)
"""

DISTINCT_RAW_ROWS_SQL = "SELECT DISTINCT * FROM spec_records"

COMPLETE_RAW_ROWS_SQL = f"SELECT * FROM spec_records WHERE {_present_sql(CONTENT + ['source_file', 'loaded_at'])}"

CLEANING_COUNTS_SQL = f"""
WITH g AS (SELECT {_CONTENT_LIST}, COUNT(*) AS copies FROM spec_records GROUP BY ALL)
SELECT CAST(SUM(copies) AS BIGINT) AS raw_rows,
       CAST(COUNT(*) AS BIGINT) AS distinct_rows,
       CAST(COUNT(*) FILTER (WHERE {COMPLETE_CONTENT_SQL}) AS BIGINT) AS complete_rows
FROM g
"""

FIRST_CLEANED_ROWS_SQL = f"""
SELECT * FROM (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY {_CONTENT_LIST}) AS INTEGER) AS rank, {_CONTENT_LIST}
  FROM ({CLEANED_ROWS_SQL})
) WHERE rank <= 20
"""

NUMERIC_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE x IS NULL) AS n_null,
       COUNT(*) FILTER (WHERE isnan(x)) AS n_nan,
       COUNT(DISTINCT v) AS n_distinct, MIN(v) AS min_value, MAX(v) AS max_value,
       AVG(v) AS mean, STDDEV_SAMP(v) AS stddev_samp
FROM (SELECT CAST({c} AS DOUBLE) AS x, CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END AS v
      FROM spec_records)"""
    for c in NUMERIC
)

REPEATED_RAW_ROWS_SQL = "SELECT *, COUNT(*) AS copies FROM spec_records GROUP BY ALL HAVING COUNT(*) >= 2"

INCOMPLETE_RAW_ROWS_SQL = f"""
SELECT *, concat_ws(',', {", ".join(f"CASE WHEN NOT ({_present_sql([c])}) THEN '{c}' END" for c in CONTENT)}) AS null_columns
FROM spec_records WHERE NOT ({COMPLETE_CONTENT_SQL})
"""

MPG_BY_YEAR_ORIGIN_SQL = f"""
SELECT Year, Origin, COUNT(*) AS n_rows, AVG(MPG) AS avg_mpg, MIN(MPG) AS min_mpg, MAX(MPG) AS max_mpg
FROM ({CLEANED_ROWS_SQL}) GROUP BY Year, Origin
"""

TOP_CAR_NAMES_SQL = """
WITH g AS (SELECT car_name, COUNT(*) AS n_rows FROM spec_records WHERE car_name IS NOT NULL GROUP BY car_name),
     t AS (SELECT COUNT(*) AS total FROM spec_records)
SELECT * FROM (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY n_rows DESC, car_name) AS INTEGER) AS rank, car_name, n_rows,
         CAST(n_rows AS DOUBLE) / total AS share
  FROM g, t
) WHERE rank <= 20
"""

TOP_MODELS_BY_MPG_SQL = f"""
SELECT * FROM (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY avg_mpg DESC, car_name) AS INTEGER) AS rank, car_name, n_rows, avg_mpg
  FROM (SELECT car_name, COUNT(*) AS n_rows, AVG(MPG) AS avg_mpg FROM ({CLEANED_ROWS_SQL}) GROUP BY car_name)
  WHERE n_rows >= 30
) WHERE rank <= 10
"""

FEATURE_CORRELATIONS_SQL = f"WITH c AS ({CLEANED_ROWS_SQL})\n" + "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
       CASE WHEN STDDEV_POP({a}) > 0 AND STDDEV_POP({b}) > 0 THEN {'1.0' if a == b else f'CORR({a}, {b})'} END AS corr
FROM c"""
    for a in NUMERIC
    for b in NUMERIC
)

DAILY_LOAD_VOLUME_SQL = f"""
SELECT CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS day,
       COUNT(DISTINCT (source_file, loaded_at)) AS n_loads,
       COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE {COMPLETE_CONTENT_SQL}) AS n_complete
FROM spec_records GROUP BY 1
"""

REDELIVERED_LOADS_SQL = """
SELECT source_file, COUNT(DISTINCT loaded_at) AS n_loads, MIN(loaded_at) AS first_loaded_at,
       MAX(loaded_at) AS last_loaded_at, COUNT(*) AS n_rows
FROM spec_records GROUP BY source_file HAVING COUNT(DISTINCT loaded_at) >= 2
"""

ORIGIN_VARIANTS_SQL = f"""
SELECT Origin, canonical, Origin = canonical AS is_canonical, n_rows FROM (
  SELECT Origin, COUNT(*) AS n_rows,
         CASE lower(translate(trim(Origin), '{ACCENTED}', '{PLAIN}'))
           {" ".join(f"WHEN '{n.lower()}' THEN '{n}'" for n in CANONICAL_ORIGINS)} END AS canonical
  FROM spec_records GROUP BY Origin
)
"""

DAY_ORIGIN_COUNTS_SQL = """
SELECT CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS day, Origin, COUNT(*) AS n_rows
FROM spec_records GROUP BY 1, 2
"""
