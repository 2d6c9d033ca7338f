"""SimHash near-duplicate detection: link fingerprints within a small Hamming distance.

Fingerprints are compared exactly, one pair of tiles at a time, using XOR and popcount. The
difference in popcounts is a lower bound on the Hamming distance, so fingerprints are tiled in
popcount order and tile pairs whose popcount ranges are too far apart are skipped.

That alone would still be quadratic in corpus size, so the 64 bits are split into `radius + k`
blocks. Fingerprints within `radius` must match on at least `k` blocks, so they are bucketed by each
combination of `k` blocks and compared only within a bucket. No matching pair is missed.
"""

from functools import partial
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.batches import Arrays
from rowtide.llm.cells import compare_in_cells, drop_singleton_buckets
from rowtide.llm.clusters import find_component_roots, propagate_component_min
from rowtide.llm.frames import document_text, lookup, select_documents, text_key
from rowtide.runtime import materialize

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
SLICE_ROWS = 1024

_FINGERPRINT_BITS = 64
_SEED = 42
_TILE_ROWS = 128
_SHINGLES_PER_BATCH = 65_536


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a bigint SimHash: the bits set in more than half of the shingles' XXH64 hashes.

    ASCII letters are lowercased and words are joined with a single space. A text with fewer than
    `shingle_words` words forms a single shingle, and a text with no words has fingerprint zero.
    """

    def hash_text(encoded: bytes) -> int:
        words = encoded.lower().split()
        width = min(shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
        )
        bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(
                axis=0, dtype=np.int32
            )
        return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([hash_text(encoded.as_py()) for encoded in texts], pa.int64())

    return simhash(text.cast("binary"))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return `doc_id`, `text_key`, `fingerprint`, `component_id` and `kept` for each input row.

    Fingerprints within Hamming distance `radius` are linked. `component_id` is the smallest
    `doc_id` in the connected component, and `kept` flags that document. Null and empty texts have
    fingerprint zero and are linked like any other. A null `doc_id` sorts last. Duplicate rows get
    identical results; different texts with the same id are evaluated separately. Other columns are
    ignored. Fingerprints are deduplicated first, and each task compares two slices of about
    `slice_rows` fingerprints at a time.
    """
    if not 0 <= radius < _FINGERPRINT_BITS // 2:
        raise ValueError(
            f"the radius must be from 0 to {_FINGERPRINT_BITS // 2 - 1} bits"
        )
    fingerprints = docs.select(
        F.col("doc_id").cast("bigint"),
        text_key(),
        fingerprint(document_text(), shingle_words).alias("node"),
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min(sort_key).alias("first")), "distinct"
    )

    masks = _block_masks(radius, nodes.count(), slice_rows)
    keys = F.array(*(F.col("node").bitwiseAND(F.lit(mask)) for mask in masks))
    bucket_cols = ["choice", "bits"]
    candidates = drop_singleton_buckets(
        nodes.select("node", F.posexplode(keys).alias(*bucket_cols)), bucket_cols
    )
    edges = compare_in_cells(
        candidates,
        bucket_cols,
        slice_rows,
        partial(_build_spanning_forest, radius),
        ["a", "b"],
    )
    # Materialize so that comparison and component merging run in separate stages. Otherwise each
    # core would hold two Python workers.
    edges = materialize(edges, "links")

    return lookup(
        fingerprints, propagate_component_min(nodes, edges, "first"), ["node"], "inner"
    ).select(
        "doc_id",
        "text_key",
        F.col("node").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
        (sort_key == F.col("first")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` component, preserving all columns."""
    representatives = find_near_duplicates(docs, shingle_words, radius).filter("kept")
    return select_documents(
        docs, representatives.select("doc_id", "text_key").distinct()
    )


def _block_masks(radius: int, num_fingerprints: int, bucket_rows: int) -> list[int]:
    """Return a signed bitmask for each combination of `k` blocks.

    Uses the smallest `k` for which the expected bucket size is at most `bucket_rows`.
    """
    k = 1
    while num_fingerprints > bucket_rows * 2 ** (_FINGERPRINT_BITS * k / (radius + k)):
        k += 1
    bounds = [_FINGERPRINT_BITS * n // (radius + k) for n in range(radius + k + 1)]
    blocks = [(1 << stop) - (1 << start) for start, stop in pairwise(bounds)]
    masks = [sum(combination) for combination in combinations(blocks, k)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _tile_by_popcount(
    rows: np.ndarray, popcounts: np.ndarray
) -> list[tuple[np.ndarray, int, int]]:
    """Split row indices into tiles in popcount order, each with its min and max popcount."""
    rows = rows[np.argsort(popcounts[rows])]
    tiles = (
        rows[start : start + _TILE_ROWS] for start in range(0, len(rows), _TILE_ROWS)
    )
    return [(tile, int(popcounts[tile[0]]), int(popcounts[tile[-1]])) for tile in tiles]


def _build_spanning_forest(
    radius: int, cell: Arrays, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray] | None:
    """Build a spanning forest of the matches between two slices, with fewer edges than rows."""
    fingerprints = cell["node"].view(np.uint64)
    popcounts = np.bitwise_count(fingerprints)
    left_tiles = _tile_by_popcount(left, popcounts)
    right_tiles = left_tiles if right is left else _tile_by_popcount(right, popcounts)
    edges = []
    for tile_idx, (left_rows, left_min, left_max) in enumerate(left_tiles):
        for right_rows, right_min, right_max in right_tiles[
            tile_idx if right is left else 0 :
        ]:
            if max(right_min - left_max, left_min - right_max) > radius:
                continue
            distances = np.bitwise_count(
                fingerprints[left_rows, None] ^ fingerprints[right_rows]
            )
            i, j = np.nonzero((distances <= radius) & (distances > 0))
            if len(i):
                edges.append((left_rows[i], right_rows[j]))
    if not edges:
        return None
    roots = find_component_roots(len(fingerprints), *map(np.concatenate, zip(*edges)))
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return cell["node"][non_roots], cell["node"][roots[non_roots]]
