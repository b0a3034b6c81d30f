"""Behaviour analytics for a web shop on PySpark.

``plans`` and ``streaming`` contain the runnable jobs, ``operators`` the DataFrame transformations
they use, ``functions`` the column expressions, and ``sources`` the readers and writers.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy and Arrow task helpers by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
