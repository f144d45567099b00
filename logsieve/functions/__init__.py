"""Column expressions: the per-row building blocks of the jobs.

Everything here returns a ``pyspark.sql.Column`` built from Spark's built-in
functions, so it stays inside whole-stage code generation.
"""
