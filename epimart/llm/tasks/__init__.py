"""Vectorized kernels that the corpus operators run on Spark executors.

Like :mod:`epimart.tasks`, these modules are pickled by value with the task, so the library does not
need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
