"""Operators for preparing language-model training data, on Spark DataFrames.

Each module holds one operator: a general function on DataFrames and, below it,
the job that applies it to the corpus tables of a data folder.
"""
