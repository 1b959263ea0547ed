"""Executor-side Python code for operations that Spark's built-in functions do not support.

These modules import nothing else from the library and are pickled by value with the task, so
executors need numpy, pandas and pyarrow but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
