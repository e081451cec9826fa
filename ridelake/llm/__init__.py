"""Preparing text corpora for language-model training: cleaning, deduplication, mixing, encoding.

Every module offers an operator on DataFrames and a job of
``(spark, raw)`` that applies it to a table of the raw folder.
"""

import sys

from pyspark import cloudpickle

# Python functions travel with the jobs that call them, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
