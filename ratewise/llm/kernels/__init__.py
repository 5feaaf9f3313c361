"""Executor-side kernels for the corpus operators, which process Arrow batches.

These modules import nothing from the package except each other and are pickled by value with each job, so
executors do not need the package installed. For the same reason, broadcast values must be plain data.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
