"""Operators that turn a text corpus into training data for language models.

Spark partitions, shuffles and joins the data; NumPy and Arrow process bounded batches within tasks.
Task code is pickled by value with each job, so executors need only the third-party dependencies.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
