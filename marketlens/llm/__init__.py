"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames and a ``*_job(spark, data_dir)``
runner that applies it to a whole table of a data folder.
"""
