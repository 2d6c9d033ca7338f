"""Mergeable sketches of bounded size."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 HyperLogLog buckets give a standard error of 0.8% in at most 16 KiB.
HLL_PRECISION = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values of a column of any type into a HyperLogLog sketch."""
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), HLL_PRECISION)
