"""Common data analysis tasks as Spark jobs.

``functions`` contains column expressions, ``operators`` DataFrame transformations and ``ml`` fitted models.
``plans`` and ``streaming`` apply them to the tables declared in ``sources``.
"""

import sys

from pyspark import cloudpickle

# Pickle the few NumPy steps by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
