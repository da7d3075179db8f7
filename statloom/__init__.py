"""Exploratory statistics and hypothesis tests for large tables, built on Spark DataFrames.

``functions`` builds column expressions, ``operators`` provides DataFrame transformations,
``sources`` reads and writes data, ``streaming`` updates results incrementally, and ``plans``
combines them into jobs that run on a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
