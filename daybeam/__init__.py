"""Day-ahead output forecasting for fleets of solar stations, on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle this package by value so that executors can run its code without having it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
