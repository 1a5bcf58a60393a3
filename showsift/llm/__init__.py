"""Operators that turn a document corpus into training data for language models.

The operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Null text is treated as empty,
and text is never truncated. Nothing else in showsift depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's NumPy routines by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
