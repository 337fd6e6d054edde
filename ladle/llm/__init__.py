"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames and the query that applies it to
the tables of a data folder. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Executors get this package's functions by value and need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
