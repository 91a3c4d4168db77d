"""Preparing language-model training text with Spark.

Each module holds one operator over a table of documents; ``queries`` applies
them to stored tables.  Python functions of this package that run in Spark
tasks are shipped by value, so executors need no copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
