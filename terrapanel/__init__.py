"""terrapanel: regional panel analytics on Spark.

Turns raw statistical extracts (wide, text-typed, dirty) into clean
entity-by-period panels, indexes them against a benchmark, measures
mobility, inequality, concentration and specialization, and fits and
explains models, all as DataFrame and MLlib jobs.
"""

import sys

from pyspark import cloudpickle as _cloudpickle

# Python code shipped to executors (mapInPandas steps, pandas UDFs) is pickled
# by value, so executors need not have this package installed or on their path.
_cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session", "catalog"]
