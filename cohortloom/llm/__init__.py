"""Operators that turn crawled pages and documents into a training corpus for language models."""

import sys

from pyspark import cloudpickle

# Pickle helpers by value with their tasks, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
