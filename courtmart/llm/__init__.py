"""Text corpus preparation for language model training.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and each module ends
with a function that applies its operator to an input folder. Nothing else in the library depends
on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
