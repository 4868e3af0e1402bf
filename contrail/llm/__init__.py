"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions from DataFrames to DataFrames and,
where it reads recorded tables, a ``*_report(spark, data_dir)`` job over them.
Nothing else in the library imports this package.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Functions of this package travel to the executors with each job, so executors
# need numpy and pyarrow but no installed copy of the library.
register_pickle_by_value(sys.modules[__name__])
