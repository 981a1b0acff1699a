"""Tabular analytics on Spark: profiling, quality, cleaning, statistics,
time series, insights, models and explanations as DataFrame jobs."""

import sys

from pyspark import cloudpickle

# Functions shipped to Python workers (pandas UDFs, grouped maps) are pickled
# with this package's code by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
