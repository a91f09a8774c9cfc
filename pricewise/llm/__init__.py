"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface over DataFrames, and the job of ``(spark, tables_dir)`` that
applies it to a whole table.
"""
