"""Operators that turn a text corpus into training data for language models."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors need NumPy, Arrow and xxhash but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
