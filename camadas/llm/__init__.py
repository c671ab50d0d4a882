"""Operators that prepare text for training language models.

Each module holds one operator; ``queries`` applies them to the tables of a
data folder. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with the job, so executors need no
# copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
