"""Motor-racing telemetry on Spark: ingest, enrich, score, alert, store and report."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the Python helpers that run inside tasks by value, so executors
# do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
