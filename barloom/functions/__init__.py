"""Column-level expression builders.

Most return Spark SQL expression strings, which can be composed and passed to ``selectExpr``, ``where``
or ``pyspark.sql.functions.expr``. Each expression then takes one JVM call instead of one per
operator, which matters for plans as wide as the feature matrix.
"""
