"""Operators that prepare a text corpus for training language models.

All operators accept texts of any length without truncation and return an empty result for empty
input. Each documents how it handles nulls, ties, duplicate rows and column name collisions.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
