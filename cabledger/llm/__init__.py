"""Text preprocessing operators for language-model training. Nothing else in the library depends on them.

Document tables have an integer ``doc_id`` column and a ``text`` column. Operators that add columns
overwrite input columns of the same name and pass all others through.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
