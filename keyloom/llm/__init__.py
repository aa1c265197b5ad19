"""Operators that prepare a text corpus for training a language model.

Nothing else in keyloom imports this package. See ``corpus`` for the conventions shared by all operators.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
