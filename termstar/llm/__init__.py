"""Operators that prepare text corpora for training language models.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. Nothing else in the
library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side helpers by value, so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
