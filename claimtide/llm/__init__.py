"""Text corpus preparation for language-model training: scoring, deduplication, decontamination and mixing.

The operators take a DataFrame of documents with a ``text`` column and, for cross-document operations, an integer
``doc_id``. Spark handles partitioning, shuffles and joins; NumPy does the computation on each task's Arrow batches.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors need only third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
