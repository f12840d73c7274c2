"""Operators for preparing language-model training text: filters, deduplication, mixing, packing."""

import sys

from pyspark import cloudpickle

# Functions that run in executors travel with their tasks, so executors need
# the libraries these use but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
