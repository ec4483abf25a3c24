"""Operators that prepare text for training language models, each over whole tables.

Functions of this package that run inside tasks travel with the job, so the executors need the
third-party libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
