"""Operators that prepare a text corpus for training a language model.

Every operator takes DataFrames and the names of its input columns. Other columns never affect
it, regardless of their names. When an operator passes its input through, any column it adds
overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
