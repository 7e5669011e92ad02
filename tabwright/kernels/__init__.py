"""NumPy kernels that process one block of rows. Spark builds and distributes the blocks and aggregates the results.

These modules are pickled by value and shipped with the tasks, so the package need not be installed on the executors.
They may therefore import each other, but nothing else from tabwright.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
