"""Operators for preparing text corpora: classify, score, de-duplicate, clean and tokenise documents.

Each module holds one operator with a general interface (DataFrames in, DataFrames out) and its
parameters as arguments.  ``quire.llm.queries`` applies them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions of this sub-package run inside Python workers; ship them by value so
# the workers need not have the package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
