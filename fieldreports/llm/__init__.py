"""Preparing text corpora for language-model training: filters, deduplication, scoring, mixing, tokenizing.

Functions of this package that run inside tasks are sent along with the job, so executors need
numpy and pyarrow but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
