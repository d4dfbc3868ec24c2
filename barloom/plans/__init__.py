"""Predefined queries over a folder of market tables, each a function of ``(spark, folder)``.

Queries that run a write job direct its output to a new folder under ``spark.checkpoint.dir`` and
return the written data, so the input folder is never modified. The ``*_sql`` modules provide
equivalent DuckDB SQL, and the tests compare the results of both implementations.
"""
