"""DataFrame operators that Spark does not provide, designed to handle key skew."""

import sys

from pyspark import cloudpickle

# Pickle this package's few NumPy routines by value so it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
