"""A star-schema mart of monthly service indicators, loaded from yearly spreadsheets with Spark."""

import sys

from pyspark import cloudpickle

# Pickle the Python helpers used in tasks by value, so executors do not need this package
# installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
