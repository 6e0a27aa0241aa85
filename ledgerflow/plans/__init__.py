"""Predefined jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

A ``.sql`` file next to a job contains the equivalent DuckDB query; the tests compare their results.
"""
