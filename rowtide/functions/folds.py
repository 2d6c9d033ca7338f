"""Aggregates with mergeable partial results, for incremental computation."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class MergeableAggregate(NamedTuple):
    """An aggregate function and a function that merges two partial results. Both ignore nulls."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


MAX = MergeableAggregate(F.max, F.greatest)
MIN = MergeableAggregate(F.min, F.least)
SUM = MergeableAggregate(
    F.sum, lambda left, right: F.coalesce(left + right, left, right)
)
