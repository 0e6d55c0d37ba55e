"""Incremental loading and analysis of ranked match data on Spark.

Functions that run Python on executors (fetching, stateful streams) are pickled together with
this package's code, so executors need no installed copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
