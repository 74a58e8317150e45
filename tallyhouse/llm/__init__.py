"""Operators that prepare a text corpus for training a language model.

Nothing else in the library imports this package. Functions that run on executors are pickled by
value, so executors need numpy, pyarrow and xxhash, but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
