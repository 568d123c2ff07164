"""Operators that turn a text corpus into training data for language models.

Nothing else in the library depends on this package. ``corpus`` defines how all operators handle null and
duplicate ids, and ``queries`` runs each operator on a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
