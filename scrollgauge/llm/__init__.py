"""Operators that prepare a text corpus for training language models.

Spark handles partitioning, shuffles and joins; NumPy and Arrow process bounded batches within each
task. The task code is pickled by value, so executors don't need this package installed.

Operators that add columns overwrite input columns of the same name and preserve all others.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
