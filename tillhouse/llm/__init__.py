"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. ``queries`` applies each operator to a
directory of tables, and ``corpus_pipeline.py`` in the repository root chains five of them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
