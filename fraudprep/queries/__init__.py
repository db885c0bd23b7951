"""Prebuilt jobs and reports over a directory of raw Parquet tables.

Every public function in these modules takes ``(spark, data_dir)`` and returns a DataFrame. Those
that also write output take an optional ``output_dir``. Each ``*_sql`` module is a DuckDB SQL
reference implementation of the corresponding PySpark module, and tests check that the two match.
"""
