"""Operators for building language-model training data from large text corpora.

Functions that run inside Python workers are sent there whole, so that executors need
no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
