"""Text corpus preparation for language model training.

A documents table has a 64-bit `doc_id` column and a `text` column. Nothing else in the library
depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
