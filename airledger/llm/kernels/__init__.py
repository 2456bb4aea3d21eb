"""The NumPy and Arrow steps that run inside tasks, on pieces of bounded size.

These modules import only each other and are sent along with the tasks, so the package need not be
installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
