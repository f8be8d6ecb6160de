"""Predict course completion and learning outcomes from enrollment records, on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle this package's code by value so that executors can run tasks without having it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
