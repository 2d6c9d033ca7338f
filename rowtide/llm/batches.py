"""Reshape the Arrow batches that Spark passes to a task."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

Arrays = dict[str, np.ndarray]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous item, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def iter_batch_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges whose total size exceeds `limit` by at most one item."""
    bins = sizes_to_offsets(sizes)[:-1] // limit
    return pairwise([*np.flatnonzero(np.diff(bins, prepend=-1)).tolist(), len(sizes)])


def binary_slices(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of `values` sliced at consecutive `offsets`."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[Arrays]:
    """Yield groups of consecutive rows with equal, non-null `keys`. Group size must be bounded."""
    pending = None
    for batch in batches:
        columns = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.schema.names
        }
        if pending:
            columns = {
                name: np.concatenate([pending[name], columns[name]]) for name in columns
            }
        key_changed = np.any(
            [columns[key][1:] != columns[key][:-1] for key in keys], axis=0
        )
        starts = [0, *(np.flatnonzero(key_changed) + 1).tolist()]
        for start, stop in pairwise(starts):
            yield {name: values[start:stop] for name, values in columns.items()}
        pending = {name: values[starts[-1] :] for name, values in columns.items()}
    if pending and len(pending[keys[0]]):
        yield pending
