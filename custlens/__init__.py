"""Customer analytics on Apache Spark: segments, lifetime value, cohorts, baskets and personas."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in Python workers by value, so executors only need NumPy and
# PyArrow and not an installed copy of this package. These functions must reference their helpers
# directly by name; accessing one as a module attribute would serialize the entire module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
