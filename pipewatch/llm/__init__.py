"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame with an integer ``doc_id`` and a ``text`` column. Null text is treated as
empty and invalid UTF-8 bytes as U+FFFD. Null ids are passed through like any other id, and extra
columns are allowed regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
