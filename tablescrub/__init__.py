"""tablescrub: clean messy tables and find the rows that do not belong, on Spark.

Every operator is a DataFrame-in, DataFrame-out function built from Spark SQL
expressions, aggregates, joins and MLlib estimators. Only statistics and model
parameters (quartiles, fences, centres) ever reach the Spark driver.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions that run in Python workers travel with their code, so workers need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
