"""Ourives: a bronze, silver and gold retail warehouse on Apache Spark.

Three CSV feeds (customers, sales and support tickets) are loaded incrementally, cleaned, modelled
as a star schema and aggregated. `ourives.plans.medallion.run` runs the pipeline end to end.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the functions that run in tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
