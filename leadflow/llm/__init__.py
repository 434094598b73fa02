"""Corpus preparation for language model training: cleaning, deduplication, mixing, tokenisation and storage.

Every operator takes DataFrames. The ``jobs`` module runs each operator on a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need its dependencies installed but not the library itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
