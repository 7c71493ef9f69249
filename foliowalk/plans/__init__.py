"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries run the operators and jobs on the directory's tables with default settings. Intermediate job output is written
to new paths in the shared working directory. Each ``*_sql`` module is an independent DuckDB SQL reference
implementation of the corresponding Spark module, and the tests compare their results.
"""
