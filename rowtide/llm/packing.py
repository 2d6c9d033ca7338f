"""Pack documents into fixed-length training sequences using bounded-space online best-fit.

Documents are split only if they exceed the sequence length. Each incoming chunk is assigned to the
open sequence with the least free space that fits it. If none fits and the limit on open sequences
is reached, the fullest is closed.

Chunks are processed in random groups, each about as large as the open sequence limit and sorted
longest first. A group's short chunks then fill the gaps left by its long ones while those sequences
are still open.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.batches import binary_slices, sizes_to_offsets
from rowtide.llm.frames import document_text, columns_except
from rowtide.llm.tokens import Encoder
from rowtide.runtime import materialize

SEQUENCE_TOKENS = 2048
MAX_OPEN_SEQUENCES = 4096
CHUNKS_PER_TASK = 100_000


class OpenBins:
    """Tracks up to `limit` open bins. A bitset has bit `n` set if any bin has free space `n`."""

    def __init__(self, capacity: int, limit: int):
        self.capacity = capacity
        self.limit = limit
        self.open = 0
        self._started = 0
        self._spaces = 0
        self._bins = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to a bin and return the bin id and the chunk's offset within it."""
        if length is None or not 0 < length <= self.capacity:
            raise ValueError(f"a piece of length {length} does not fit a sequence")
        if candidate_mask := self._spaces >> length << length:
            bin_id, free_space = self._take_fullest(candidate_mask)
        else:
            if self.open == self.limit and length < self.capacity:
                self._take_fullest(self._spaces)
            bin_id, free_space = self._started, self.capacity
            self._started += 1
        if remaining := free_space - length:
            self._bins[remaining].append(bin_id)
            self._spaces |= 1 << remaining
            self.open += 1
        return bin_id, self.capacity - free_space

    def _take_fullest(self, candidate_mask: int) -> tuple[int, int]:
        free_space = (candidate_mask & -candidate_mask).bit_length() - 1
        bin_id = self._bins[free_space].pop()
        if not self._bins[free_space]:
            self._spaces ^= 1 << free_space
        self.open -= 1
        return bin_id, free_space


def chunk_documents(
    docs: DataFrame, encoder: Encoder, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each `text`, append `end_id` and split the ids into chunks that fit a sequence.

    Returns `doc_id`, the zero-based chunk index `piece`, `start` and `length` in tokens, and `ids`
    as little-endian 32-bit integers. Only a document's first chunk can be shorter than `capacity`.
    Null or empty text yields just `end_id`. Null ids and duplicate rows are chunked normally; other
    columns are ignored.
    """

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, offsets in encoder.documents(batches, end_id):
            sizes = np.diff(offsets)
            chunk_counts = -(-sizes // capacity)
            doc_index = np.repeat(np.arange(len(sizes)), chunk_counts)
            chunk_index = (
                np.arange(len(doc_index)) - sizes_to_offsets(chunk_counts)[doc_index]
            )
            end = (
                sizes[doc_index]
                - (chunk_counts[doc_index] - 1 - chunk_index) * capacity
            )
            length = np.minimum(end, capacity)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_index),
                    "piece": chunk_index.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": binary_slices(token_ids, sizes_to_offsets(length)),
                }
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), document_text().alias("text"))
    return texts.mapInArrow(
        chunk_batches, "doc_id bigint, piece int, start long, length long, ids binary"
    )


def pack_best_fit(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    open_sequences: int = MAX_OPEN_SEQUENCES,
    pieces_per_task: int = CHUNKS_PER_TASK,
) -> DataFrame:
    """Pack rows by `length`, adding or replacing the `sequence_id` and `offset` columns.

    Each task streams through a random partition of the chunks, so large sources and long or
    duplicate documents cause no skew. The order is materialized first to make task retries
    deterministic. All columns are shuffled: drop `ids` if only a packing plan is needed.
    """
    row = F.struct(*columns_except(chunks, "sequence_id", "offset")).alias("row")
    shuffle_key = F.xxhash64(F.monotonically_increasing_id()).alias("arrival")
    keyed_chunks = materialize(chunks.select(row, shuffle_key), "pieces")
    num_chunks = max(keyed_chunks.count(), 1)
    num_partitions = math.ceil(num_chunks / pieces_per_task)
    group_id = F.pmod(
        "arrival", F.lit(math.ceil(num_chunks / num_partitions / open_sequences))
    )
    partitioned = keyed_chunks.repartition(num_partitions, "arrival")
    partitioned = partitioned.sortWithinPartitions(
        group_id, F.desc("row.length"), "arrival"
    )
    base_sequence_id = F.shiftleft(F.spark_partition_id().cast("bigint"), 32)
    partitioned = partitioned.select("row", base_sequence_id.alias("sequence_id"))

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(capacity, open_sequences)
        for batch in batches:
            placements = [
                bins.place(length)
                for length in batch["row"].field("length").to_pylist()
            ]
            bin_ids, offsets = np.array(placements, np.int64).reshape(-1, 2).T
            columns = {
                "sequence_id": batch["sequence_id"].to_numpy() + bin_ids,
                "offset": offsets,
            }
            yield pa.record_batch({"row": batch["row"], **columns})

    schema = partitioned.withColumn("offset", F.col("sequence_id")).schema
    return partitioned.mapInArrow(pack_partition, schema).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` and its chunks' `doc_ids` and `offsets`.

    The offsets mark where attention and position ids should reset. A sequence has no more chunks
    than tokens, so the group size is bounded.
    """
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(chunks)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
