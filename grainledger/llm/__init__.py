"""Operators that turn a raw text corpus into training data: sharding, mixing, filtering, deduplication,
packing, chat formatting and vector search. ``queries`` applies them to whole tables."""

import sys

from pyspark import cloudpickle

# The functions that run inside tasks travel with the job, so the executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
