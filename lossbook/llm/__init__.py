"""Corpus preparation for language model training: scoring, filtering, deduplication and mixing.

Operators read only the columns they specify, so other columns can have any name. Filters return the
input columns unchanged; all other operators return a new table keyed by ``doc_id``.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
