"""Write a corpus as flat binary files of token ids, and read them back.

The output directory contains shards, ordered by name:

- `NAME.bin` holds only the concatenated token ids of its documents, little-endian, 16 bits each if
  the vocabulary fits and 32 otherwise. A trainer can memory-map it.
- `NAME.idx` holds a header and two Elias-Fano sequences: document boundaries, and document ids
  relative to the shard's first id. Together they take about two bytes per document.
- `manifest`, a Parquet table, lists each shard's `name`, `documents`, `tokens` and `start`.

The manifest is written last, and readers load only the shards it lists. Shard files are written to
a temporary path and renamed when complete, so failed or retried tasks are safe. Tasks access the
directory through `pyarrow.fs`.
"""

import struct
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.batches import binary_slices, sizes_to_offsets, iter_batch_ranges
from rowtide.llm.elias_fano import EliasFano, encode
from rowtide.llm.frames import document_text, with_offset
from rowtide.llm.tokens import ID_TYPE, Encoder
from rowtide.runtime import materialize
from rowtide.sources.files import Files

SHARD_TOKENS = 2**28

_SHARD_DOCUMENTS = 2**18
_TOKENS_PER_READ = 2**21
_MAGIC = b"RTEF"
# The magic bytes, bytes per token id, and the first document's id.
_HEADER = "<4sBq"
_SHARD_SCHEMA = "name string, documents bigint, tokens bigint"

Chunk = tuple[pa.Array, np.ndarray, np.ndarray]


class Shard:
    """Random-access reader for a shard's documents, given its URI without the file extension."""

    def __init__(self, uri: str):
        self._fs, self._path = _resolve_filesystem(uri)
        with self._fs.open_input_stream(f"{self._path}.idx") as file:
            index = file.read()
        magic, id_bytes, self._first_id = struct.unpack_from(_HEADER, index)
        if magic != _MAGIC:
            raise ValueError(f"{uri}.idx is not a token index")
        self._type = np.dtype(f"<u{id_bytes}")
        self._boundaries = EliasFano(index, struct.calcsize(_HEADER))
        self._doc_ids = EliasFano(index, self._boundaries.end)

    def __len__(self) -> int:
        return len(self._boundaries) - 1

    def offsets(self, start: int, stop: int) -> np.ndarray:
        """Return the token offsets of documents in `[start, stop)`, plus the final end offset."""
        return self._boundaries.values(start, stop + 1).astype(np.int64)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the concatenated token ids of documents in `[start, stop)`."""
        start_byte, end_byte = (
            self._boundaries[n] * self._type.itemsize for n in (start, stop)
        )
        with self._fs.open_input_file(f"{self._path}.bin") as file:
            data = file.read_at(end_byte - start_byte, start_byte)
        if len(data) != end_byte - start_byte:
            raise OSError(f"{self._path}.bin is shorter than its index says")
        return np.frombuffer(data, self._type)

    def doc_ids(self, start: int, stop: int) -> pa.Array:
        """Return the `doc_id` of each document in `[start, stop)`. Null ids come last."""
        relative_ids = self._doc_ids.values(
            *(min(n, len(self._doc_ids)) for n in (start, stop))
        )
        non_null_ids = pa.array(relative_ids.astype(np.int64) + self._first_id)
        return pa.concat_arrays(
            [non_null_ids, pa.nulls(stop - start - len(non_null_ids), pa.int64())]
        )

    def find(self, doc_id: int) -> int | None:
        """Return the index of the first document with this id, or None if there is none."""
        relative_id = doc_id - self._first_id
        idx = bisect_left(self._doc_ids, relative_id)
        return (
            idx
            if idx < len(self._doc_ids) and self._doc_ids[idx] == relative_id
            else None
        )


def write_token_files(
    docs: DataFrame,
    target: str,
    encoder: Encoder,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Write each `text`'s token ids and `end_id` to the new directory `target`, in `doc_id` order.

    Null or empty text is written as just `end_id`. Null ids sort last, ties are broken by a hash of
    the text, and duplicate rows are all written. A shard is closed soon after it reaches
    `shard_tokens`, always at a document boundary. Empty input produces an empty manifest. Other
    columns are ignored.
    """
    fs = Files(docs.sparkSession, target)
    if fs.names(target):
        raise FileExistsError(f"{target} is not empty")
    output_dir = fs.qualified(target)
    id_type = np.dtype(
        "<u2" if max(encoder.vocabulary_size, end_id + 1) <= 2**16 else "<u4"
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = encoder.documents(batches, end_id)
        for shard_idx, first_chunk in enumerate(chunks):
            name = f"shard-{TaskContext.get().partitionId():07d}-{shard_idx:05d}"
            remaining = chain([first_chunk], chunks)
            counts = _write_shard(
                f"{output_dir}/{name}", remaining, id_type, shard_tokens
            )
            yield pa.RecordBatch.from_pylist([{"name": name, **counts}])

    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("bigint"), document_text().alias("text"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards = materialize(
        sorted_texts.mapInArrow(write_partition, _SHARD_SCHEMA), "shards"
    )
    with_offset(shards, "start", F.col("tokens"), [], ["name"]).write.parquet(
        f"{output_dir}/manifest"
    )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's `doc_id`, corpus offset `start`, `n_tokens` and `ids` (4 bytes each)."""
    input_dir = Files(spark, input_dir).qualified(input_dir)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            shard = Shard(f"{input_dir}/{entry['name']}")
            for start, stop in iter_batch_ranges(
                np.diff(shard.offsets(0, len(shard))), _TOKENS_PER_READ
            ):
                offsets = shard.offsets(start, stop)
                ids = shard.ids(start, stop)
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids(start, stop),
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": binary_slices(ids.astype(ID_TYPE), offsets - offsets[0]),
                    }
                )

    manifest = spark.read.schema(f"{_SHARD_SCHEMA}, start bigint").parquet(
        f"{input_dir}/manifest"
    )
    shards = manifest.repartitionByRange(max(manifest.count(), 1), "name")
    return shards.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _write_shard(
    uri: str, chunks: Iterator[Chunk], id_type: np.dtype, token_limit: int
) -> dict:
    """Write chunks until the shard is full, and return its document and token counts."""
    doc_lengths = []
    non_null_ids = []
    num_docs = 0
    num_tokens = 0
    with _atomic_write(f"{uri}.bin") as file:
        for doc_ids, token_ids, offsets in chunks:
            file.write(token_ids.astype(id_type).tobytes())
            doc_lengths.append(np.diff(offsets))
            non_null_ids.append(doc_ids.drop_null().to_numpy())
            num_docs, num_tokens = num_docs + len(doc_ids), num_tokens + len(token_ids)
            if num_tokens >= token_limit or num_docs >= _SHARD_DOCUMENTS:
                break
    non_null_ids = np.concatenate(non_null_ids)
    first_id = int(non_null_ids[0]) if len(non_null_ids) else 0
    with _atomic_write(f"{uri}.idx") as file:
        file.write(struct.pack(_HEADER, _MAGIC, id_type.itemsize, first_id))
        file.write(encode(sizes_to_offsets(np.concatenate(doc_lengths))))
        file.write(encode((non_null_ids - first_id).view(np.uint64)))
    return {"documents": num_docs, "tokens": num_tokens}


@contextmanager
def _atomic_write(uri: str) -> Iterator[pa.NativeFile]:
    fs, path = _resolve_filesystem(uri)
    parent_dir = path.rpartition("/")[0]
    fs.create_dir(parent_dir)
    temp_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as file:
        yield file
    fs.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return LocalFileSystem(), "/" + rest.lstrip("/")
    return FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)
