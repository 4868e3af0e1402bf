"""Jobs: each reads the feed tables from a data folder and returns a DataFrame.

Every job function takes ``(spark, data_dir)``. Jobs that also write outputs
(text reports, summary tables, models, stream sinks) put them in fresh folders
below the session's shared checkpoint folder. Module-level ``*_SQL`` constants
state, in DuckDB SQL over the same tables, what a job returns; the tests
compare each job with its statement.
"""
