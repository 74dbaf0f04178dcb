"""Column expressions: calendar slices, stable keys, rounding and scaling, geometry.

Everything here returns a `pyspark.sql.Column` built from built-in functions, so
it stays inside whole-stage code generation and never calls back into Python.
"""
