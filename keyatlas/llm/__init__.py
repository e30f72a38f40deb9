"""Text corpus preprocessing for LLM training. The rest of the library does not depend on this package."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
