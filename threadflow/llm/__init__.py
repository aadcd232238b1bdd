"""Prepare a text corpus for training a language model.

Operators take documents with an integer ``doc_id`` and a ``text`` column. They read no other
columns unless documented, and filters pass all columns through unchanged, regardless of name.
"""

import sys

from pyspark import cloudpickle

# Pickle kernels by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
