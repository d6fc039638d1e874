"""Preparing text for training language models: filtering, deduplication, scoring, tokens."""

import sys

from pyspark import cloudpickle

# Python workers get the functions of this package by value, so they need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
