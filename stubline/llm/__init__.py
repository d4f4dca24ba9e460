"""Operators that turn a text corpus into training data for language models.

Each operator takes DataFrames and reads only the columns listed in its docstring, usually
``doc_id`` and ``text``, so other columns may have any name. Null text is treated as empty.
``doc_id`` may be null or duplicated, because results are joined back on both id and text.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
