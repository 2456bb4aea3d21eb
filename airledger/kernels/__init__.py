"""NumPy kernels that run inside Spark tasks on batches of bounded size.

These modules import nothing else from the package and are pickled by value, so
executors need only NumPy, pandas and PyArrow.
"""

from pyspark import cloudpickle

from airledger.kernels import correlation, huber, trees

for _module in (correlation, huber, trees):
    cloudpickle.register_pickle_by_value(_module)
