"""Vectorised text kernels that run on Arrow batches inside Spark tasks.

HTML stripping and skill matching scan every byte of the corpus. Arrow's kernels do this several
times faster than the JVM's backtracking regex engine. Everything else, such as joins, aggregation
and ranking, uses native Spark operators.
"""

import sys

from pyspark import cloudpickle

# Pickle the kernels by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
