"""Training-data preparation: deduplication, filtering, tokenising, packing and archives.

Each operator takes and returns DataFrames.  Functions that run inside Spark's
Python workers are shipped by value, so executors need no installed copy of
this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
