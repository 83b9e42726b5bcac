"""Preparation of text corpora for language-model training: deduplication, filters, scoring, packing."""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions with them, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
