"""tickforge: trade feeds to OHLCV bars, versioned bar tables and anomaly alerts on Spark.

The package is a set of ``DataFrame -> DataFrame`` operators (``operators``),
column functions (``functions``), table readers and writers (``sources``),
Structured Streaming jobs (``streaming``) and named, ready-to-run query plans
over a folder of tables (``plans``).
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions that run inside tasks (pandas group functions) travel to executors by
# value, so workers run them without this package being installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
