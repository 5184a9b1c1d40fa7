"""Operators that prepare text corpora for language-model training.

Functions of this package run inside Spark's Python workers. They are pickled
by value, so the workers need the third-party libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
