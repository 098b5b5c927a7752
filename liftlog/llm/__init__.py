"""Operators that prepare a text corpus for training a language model.

They take documents as a DataFrame with an integer `doc_id` and a `text` column; some also read
`source` or `lang`. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so the library need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
