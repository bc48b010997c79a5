"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a function on DataFrames or columns, and a
function of ``(spark, data_dir)`` that applies it to a folder of tables.
"""
