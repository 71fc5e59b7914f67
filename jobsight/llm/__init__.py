"""Preparing text corpora for language-model training: filtering, removing
duplicates and leaked test passages, tokenizing, counting and scoring.

Functions that run in Spark's Python workers are sent to them whole, so the
executors need numpy and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
