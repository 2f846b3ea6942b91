"""Operators and queries that prepare text, pages and embeddings for training language models."""

import sys

from pyspark import cloudpickle

# Functions of this package run inside Python workers: ship them by value, so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
