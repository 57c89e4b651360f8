"""Predefined jobs. Each takes a SparkSession and a directory of tables, and returns its result.

Each job with an exact result has a reference query in plain DuckDB SQL defined next to it. The SQL
is written for clarity rather than speed, and the tests validate the job against it.
"""
