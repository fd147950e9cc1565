"""End-to-end jobs. Each takes a SparkSession and the input table directory, and returns its result.

A job module's ``*_sql`` counterpart holds the equivalent DuckDB queries, which the tests use as a reference.
"""
