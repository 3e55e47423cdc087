"""Text corpus preprocessing for language model training.

Nothing else in starwake depends on this subpackage. Its task functions are pickled by value and
shipped with each job, so executors need NumPy, pandas and PyArrow but not starwake itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
