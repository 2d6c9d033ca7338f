"""Prepare text corpora for training language models: filter, deduplicate, mix, format and pack.

The rest of the library does not depend on this package. Task code is pickled by value, so
executors need numpy, pandas, pyarrow, tokenizers, xxhash and zstandard installed, but not rowtide.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
