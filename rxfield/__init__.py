"""Spark jobs for pharmaceutical field force commercial analytics."""

import sys

from pyspark import cloudpickle

# Pickle executor-side functions by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
