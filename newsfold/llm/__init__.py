"""Preparing text corpora for language-model training, as Spark jobs.

Every operator takes DataFrames and returns one; `jobs` runs them over a folder of tables.
"""
