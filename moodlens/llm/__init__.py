"""Operators for preparing language-model training data: filtering, deduplication, decontamination, mixing."""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Functions of this package travel with the tasks that run them, so executors need no copy of it.
register_pickle_by_value(sys.modules[__name__])
