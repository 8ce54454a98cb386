"""Business statistics for marketplace data, as Spark operators and ready-made jobs."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize executor-side helpers by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
