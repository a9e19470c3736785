"""Versioned rows: reduce to the latest version per key, count versions.

A key's versions are reduced to one row per key, and to distinct (key, version
time) pairs first where they are counted; both steps are aggregations with a map-side partial
step (``max_by`` and ``count`` combine), so a key with millions of versions
reaches the shuffle as one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_versions(df: DataFrame, key: str, time: str) -> DataFrame:
    """One row per (key, time); rows equal in both are copies of one version."""
    return df.dropDuplicates([key, time])


def latest_versions(df: DataFrame, key: str, time: str, count_as: str | None = None) -> DataFrame:
    """The row with the greatest ``time`` for each ``key``, all columns kept (optionally with a version count)."""
    others = [c for c in df.columns if c != key]
    # Copies only matter to the count; the greatest time alone collapses them.
    versions = distinct_versions(df, key, time) if count_as else df
    aggs = [F.max_by(F.struct(*others), F.col(time)).alias("_latest")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = versions.groupBy(key).agg(*aggs).select(key, "_latest.*", *([count_as] if count_as else []))
    return out.select(*df.columns, *([count_as] if count_as else []))
