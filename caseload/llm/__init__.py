"""Operators that turn crawled pages and documents into training data for language models.

Nothing else in the library imports this package. `queries` runs each operator on a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
