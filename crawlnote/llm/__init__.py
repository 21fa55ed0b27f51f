"""Operators that prepare training corpora for language models.

Each module holds one operator with its own interface, taking and returning
DataFrames, and a function of ``(spark, data_dir)`` that applies it to the
tables of a data folder with production settings.
"""
