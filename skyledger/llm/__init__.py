"""Operators that prepare a text corpus for language model training. The rest of the library does not depend on them.

Documents are rows with `doc_id` and `text`; pages are rows with `page_id`, `url` and `html`.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need NumPy, pandas and PyArrow installed, but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
