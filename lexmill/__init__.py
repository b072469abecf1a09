"""Text mining for job adverts on Spark: cleaning, language separation, vectors and topics."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value to ship it with tasks, so executors need only NumPy and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
