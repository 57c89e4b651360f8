"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Nothing else in linkcast depends on
this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
