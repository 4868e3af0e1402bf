"""Column expressions: parsing, calendar arithmetic and text formats.

Every function here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it runs inside whole-stage code generation on the executors.
"""
