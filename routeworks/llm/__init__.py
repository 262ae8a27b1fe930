"""Operators that turn a table of documents into training data for language models.

Each takes a DataFrame with `doc_id` and `text`; see `documents` for their shared edge-case handling.
Nothing else in routeworks depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors need the third-party libraries but not routeworks itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
