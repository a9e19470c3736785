"""odometer: vehicle fuel-economy data jobs on Spark.

Takes raw vehicle specification rows (Parquet tables or CSV uploads) to a
cleaned table, fits a ridge-regression MPG model with Spark ML, evaluates it,
persists it and scores request tables with it, in batch and as streams.

Layout:
    sources/    readers and writers (Parquet tables, CSV text lines, sinks)
    functions/  reusable column expressions (completeness, UTC dates, metrics)
    operators/  DataFrame -> DataFrame building blocks (cleaning, profiling,
                splitting, model fitting, scoring, evaluation, upserts)
    plans/      the jobs: each takes (spark, folder) and returns a DataFrame
    streaming/  Structured Streaming versions of the ingest and scoring jobs
"""

__version__ = "0.1.0"
