"""Forecasting and model audits for monthly panel data, on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the NumPy helpers ship with each task and executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
