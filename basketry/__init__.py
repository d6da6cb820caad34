"""Next-basket recommendation on Spark: recall, features, ranking, blending and evaluation."""

import sys

from pyspark import cloudpickle

# Pickle the Arrow UDFs by value so that executors do not need this package installed.
# UDFs should therefore import helpers by name; referencing a module would serialize all of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
