"""Prepare a text corpus for language-model training: filtering, deduplication, mixing, sharding and encoding.

Operators take a DataFrame with ``doc_id`` and ``text`` and return its rows with result columns appended.
An input column with the same name as a result column is replaced; all others pass through. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
