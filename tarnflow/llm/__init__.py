"""Training corpus preparation: filtering, deduplication, mixing, tokenization and search.

Nothing else in the library depends on this package. Its functions are pickled by value with
each task, so executors only need numpy, pandas, pyarrow, regex and xxhash installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
