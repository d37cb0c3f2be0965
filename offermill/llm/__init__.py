"""Operators that turn raw pages, documents and conversations into training data.

Nothing else in the library depends on this package. Its code is pickled by value with each task,
so executors need only the third-party dependencies, not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
