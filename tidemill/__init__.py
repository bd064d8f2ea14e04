"""Spark jobs for benefit scoring, quality-gated media refreshes, enrollment loads and notice stamping."""

import logging
import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())

# Pickle the few Python helpers used in tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
