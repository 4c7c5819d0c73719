"""Operators that prepare a text corpus for training a language model.

The rest of the library does not depend on this package. See `README.md` in this directory.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
