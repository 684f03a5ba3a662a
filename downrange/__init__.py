"""Downrange: load rocket-launch feeds into five tables and analyse them with Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle this package by value so its code is serialized with each task and
# executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
