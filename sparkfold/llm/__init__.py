"""Operators for preparing text and vectors as language-model training data.

Task code of this package travels to the Python workers by value, so executors
need no installed copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
