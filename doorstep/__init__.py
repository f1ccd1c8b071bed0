"""Reconcile outreach addresses with a site directory on Spark."""

import sys

from pyspark import cloudpickle

from doorstep.rules import Rules

__all__ = ["Rules"]

# Pickle the few executor-side functions by value, so the package only has to be installed
# where the job is submitted.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
