"""Operators for preparing LLM training data from web crawls. The rest of devtide does not depend on this package."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only the third-party libraries, not devtide itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
