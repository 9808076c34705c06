"""Operators that prepare large text collections for language-model training.

Each module holds one operator: a function on DataFrames, and a job function taking
``(spark, tables_dir)`` that applies it to the named tables of a folder.
"""
