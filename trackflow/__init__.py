"""Track-catalogue recommendation and model monitoring on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle by value so the NumPy routines used in tasks run on executors that don't have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
