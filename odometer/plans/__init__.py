"""The jobs. Each public function takes (spark, folder) - folder being the data
folder holding the input Parquet tables - and returns a DataFrame.

Jobs that write (cleaned tables, splits, models, sinks) write into a fresh
run folder under the session's shared checkpoint folder.
"""
