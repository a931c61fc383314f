"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column. The
rest of the library does not depend on them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
