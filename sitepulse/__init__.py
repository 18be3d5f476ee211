"""sitepulse: activity signals for ports, retail sites, cities and industrial zones on Spark.

Vessel position reports, objects detected in overhead imagery, macro indicators and news text are turned
into daily, monthly and yearly activity features, agreement statistics between sources, and forecasts.

Layout:
  sources/    explicit-schema readers and writers for the raw tables and stored outputs
  functions/  reusable Column expressions (vessel codes, safe ratios, rounding, geometry)
  operators/  DataFrame -> DataFrame building blocks, grouped by domain
  plans/      whole jobs: functions of (spark, table_root) that read the tables and compose operators
  streaming/  Structured Streaming forms of the file-arrival jobs
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions of this package that run inside Python workers (grouped pandas functions) travel with the task,
# so executors need no separate installation of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
