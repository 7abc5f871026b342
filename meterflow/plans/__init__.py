"""Named queries: functions that take a SparkSession and a data directory and return a DataFrame.

Queries that publish tables also take an ``output_dir``. Companion ``*_sql`` modules provide
reference implementations in DuckDB SQL, which the tests compare with the Spark results.
"""
