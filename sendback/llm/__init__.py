"""Operators that turn a text corpus into training data for language models.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that code ships with each task and executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
