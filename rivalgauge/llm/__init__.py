"""LLM training data preparation: extraction, filtering, deduplication and packing.

The rest of the library does not depend on this subpackage. Its task code is pickled by value, so
executors need numpy, pandas, PyArrow, regex, xxhash and tiktoken, but not the subpackage itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
