"""Barcast: generate trading signals from daily price bars for any number of symbols on Spark."""

import sys

from pyspark import cloudpickle

from barcast.settings import DEFAULTS, Settings, TreeSettings

__all__ = ["DEFAULTS", "Settings", "TreeSettings"]

# Pickle task functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
