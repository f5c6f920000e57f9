"""Text corpus preprocessing for language model training.

The operators take DataFrames with the schemas declared in ``tables`` and ignore extra columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
