"""Spark pipelines for daily market bars: ingestion, screening, features, training sequences and models."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in Python workers by value, so executors need only
# NumPy and PyArrow installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
