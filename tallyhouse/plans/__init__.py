"""Batch jobs, with one package per domain.

Within a package, transformations take DataFrames, while I/O functions take stores. The `queries`
module runs them against a directory of Parquet tables. A `.sql` file named after a query holds the
equivalent DuckDB query so that tests can compare the results.
"""
