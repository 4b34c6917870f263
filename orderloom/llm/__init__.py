"""Text corpus preparation for language model training: extraction, filtering, deduplication, mixing and packing.

Nothing else in the library imports this subpackage. Functions that run on executors are pickled by value, so
executors need the third-party dependencies but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
