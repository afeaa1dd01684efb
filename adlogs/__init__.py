"""Load, validate, model and analyse advertising logs with Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Serialise task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
