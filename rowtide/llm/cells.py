"""Run pairwise comparisons within each bucket, in cells of bounded size.

A large bucket is hash-partitioned into slices, and each pair of slices forms a cell that any task
can process. Candidate pairs exist only as a matrix within a cell, never as rows.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.batches import Arrays, iter_sorted_groups
from rowtide.llm.frames import with_group_count

# Takes a cell's columns and the row indices of its two slices, which are the same array when a
# slice is compared with itself. Returns one array per output column, or None.
Comparison = Callable[[Arrays, np.ndarray, np.ndarray], Sequence[np.ndarray] | None]

_CELLS_PER_BATCH = 256


def drop_singleton_buckets(members: DataFrame, bucket_keys: Sequence[str]) -> DataFrame:
    """Drop buckets with a single member and add the bucket size as `population`."""
    return with_group_count(members, "population", bucket_keys).filter(
        F.col("population") > 1
    )


def compare_in_cells(
    members: DataFrame,
    bucket_keys: Sequence[str],
    slice_rows: int,
    compare: Comparison,
    output_cols: Sequence[str],
) -> DataFrame:
    """Apply `compare` to every cell and return its results as the bigint `output_cols`.

    Each pair of members of a bucket is compared in exactly one cell. `members` must come from
    `drop_singleton_buckets`, and `node` must be unique within a bucket.
    """
    cell_keys = [*bucket_keys, "low", "high"]
    num_slices = F.ceil(F.col("population") / slice_rows)
    replicated = (
        members.withColumn("own", F.pmod(F.xxhash64("node"), num_slices))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_slices - 1)))
        .withColumns(
            {"low": F.least("own", "other"), "high": F.greatest("own", "other")}
        )
        .drop("other", "population")
    )

    def compare_cell(cell: Arrays) -> Sequence[np.ndarray] | None:
        low, high = cell["low"][0], cell["high"][0]
        left = np.flatnonzero(cell["own"] == low)
        right = left if low == high else np.flatnonzero(cell["own"] == high)
        return compare(cell, left, right) if len(left) and len(right) else None

    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = filter(
            None, map(compare_cell, iter_sorted_groups(batches, cell_keys))
        )
        while chunk := list(islice(results, _CELLS_PER_BATCH)):
            columns = [
                pa.array(np.concatenate(parts), pa.int64()) for parts in zip(*chunk)
            ]
            yield pa.record_batch(columns, names=list(output_cols))

    schema = ", ".join(f"{name} bigint" for name in output_cols)
    return (
        replicated.repartition(*cell_keys)
        .sortWithinPartitions(*cell_keys)
        .mapInArrow(compare_partition, schema)
    )
