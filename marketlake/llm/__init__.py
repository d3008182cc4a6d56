"""Operators that prepare documents, pages and their labels as training data.

Every operator takes and returns DataFrames; ``jobs`` holds one function per
query over a folder of Parquet tables.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors whole, so the package
# need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
