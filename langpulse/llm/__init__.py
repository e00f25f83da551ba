"""Preparing text for language-model training: filters, deduplication, decontamination, formatting, tokens."""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
"""Functions travel to the executors with the tasks that call them, so executors need no copy of this package."""
