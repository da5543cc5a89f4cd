"""Text corpus preparation for language model training.

Operators take documents as a DataFrame with an integer ``doc_id`` and a ``text`` column. Per-document operators
are column functions; the others take and return DataFrames. Operators only read or overwrite the columns they
document, so the input may have additional columns of any name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with the tasks and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
