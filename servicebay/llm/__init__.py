"""Operators that prepare a text corpus for language model training.

Nothing else in the library depends on this package. It requires PySpark and the `llm` extra.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only the dependencies installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
