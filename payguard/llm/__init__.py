"""Operators that prepare text, web and vector tables for language-model training.

Functions that run inside tasks are sent to the executors by value, so only the driver program needs
this package installed; executors need NumPy, pandas and PyArrow, and `tiktoken` for packing.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
