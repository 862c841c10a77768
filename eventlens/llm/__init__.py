"""Operators that prepare text corpora for language-model training.

Functions of this package that run inside Spark tasks are sent along with the
job, so executors need numpy and pyarrow but no installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
