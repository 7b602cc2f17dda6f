"""Column expressions used by the operators.

Everything here builds a ``pyspark.sql.Column`` from built-in functions, so
it runs inside the JVM and works on batch and streaming DataFrames alike.
"""
