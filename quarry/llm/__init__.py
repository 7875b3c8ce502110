"""Operators for preparing language-model training data: near and exact duplicates, scoring, screening, search, tokenizing."""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the tasks, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
