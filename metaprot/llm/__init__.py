"""Preparation of text corpora for training language models, as Spark jobs.

Functions that run inside Python workers are shipped by value, so executors need the
third-party packages only, not this one.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
