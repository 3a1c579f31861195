"""End-to-end analyses of the marketplace report.

Each analysis is a plain function from DataFrames to a DataFrame, plus a
``*_job(spark, data_dir)`` function that reads the raw tables of a data folder
and runs it.  Modules that can state their result in SQL also carry that SQL
as a constant (DuckDB dialect over the raw tables registered as views), which
the test suite uses as an independent check.
"""
