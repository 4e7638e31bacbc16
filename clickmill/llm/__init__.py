"""Operators that prepare a text corpus for language model training.

Operators take a DataFrame of documents with `doc_id` and `text` columns. Output columns overwrite
input columns of the same name; all other columns pass through unchanged, regardless of name. Empty
input produces empty output. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
