"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames of
documents; ``queries`` applies them to the corpus tables.  The functions of
this package travel by value into Python tasks, so executors need numpy,
pyarrow and pandas, but no installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
