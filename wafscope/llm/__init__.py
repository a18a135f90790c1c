"""Operators that prepare text corpora for training language models.

Each module holds one operator; ``queries`` applies them to whole tables.
Functions that run inside Python workers are shipped with the task, so the
executors need numpy, pyarrow and xxhash but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
