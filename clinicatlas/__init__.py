"""Clean, queryable facility tables from the captured pages of an animal-hospital directory."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the UDF helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
