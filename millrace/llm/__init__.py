"""Prepare text corpora for training language models.

This package is pickled by value and shipped with tasks, so executors do not need it installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
