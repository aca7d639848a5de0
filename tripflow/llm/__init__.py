"""Operators and a pipeline that turn raw documents into language-model
training data. Nothing outside this package imports it."""

import sys

from pyspark import cloudpickle

# Tasks get this package's code with the functions they run, so executors
# need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
