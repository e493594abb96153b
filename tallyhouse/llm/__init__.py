"""Filter, deduplicate and pack a text corpus for language model training.

Operators take documents as a DataFrame with an integer ``doc_id`` and a ``text`` column. Other
columns are ignored or passed through, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
