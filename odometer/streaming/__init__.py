"""Structured Streaming versions of the ingest, reporting and scoring jobs.

Each job reads a directory of Parquet files as a stream, keeps its progress
in a checkpoint under the shared folder, and can be stopped after any
micro-batch and restarted from that checkpoint without losing or repeating
rows. ``run_*`` functions process everything available and return when done
(``availableNow``); a long-running deployment starts the same query with a
processing-time trigger instead.
"""
