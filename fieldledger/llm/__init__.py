"""Prepare text corpora for language model training: cleaning, deduplication, scoring, mixing and packing.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
