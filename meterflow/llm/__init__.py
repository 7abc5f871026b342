"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package.
"""

from pyspark import cloudpickle

import meterflow

# Pickle Python helpers by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(meterflow)
