"""Batch queries and jobs over the declared tables, with one module per subject area.

A query takes ``(spark, data_dir)`` and returns a DataFrame. A job also takes an ``output_dir``,
writes several tables there and returns the main one. A companion ``<module>_sql`` module provides
the equivalent DuckDB SQL, and the tests compare the results of the two.
"""
