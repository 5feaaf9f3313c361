"""Arrow batch kernels for steps with no built-in Spark function. This is the only Python that runs in tasks.

These modules import nothing from the rest of the package and are pickled by value with each job, so the
package does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
