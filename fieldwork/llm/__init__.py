"""Operators that prepare text for language-model training.

Each module holds one operator that takes and returns DataFrames, and the
named query of ``(spark, data_dir)`` that applies it to a whole table.
"""
