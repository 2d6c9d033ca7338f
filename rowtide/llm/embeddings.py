"""Find near-duplicate vectors: join on spherical-cap filters, then verify by cosine similarity.

Exact duplicates are collapsed first. Each distinct vector is list-decoded to its matching filters
(`product_code.py`), and only its node id is shuffled to them. Vectors are joined back only for the
few filters shared with another vector, where they are compared as matrices of bounded size. A task
returns each vector's degree and one edge that preserves connectivity, never all matching pairs.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from rowtide.llm.batches import Arrays
from rowtide.llm.cells import compare_in_cells, drop_singleton_buckets
from rowtide.llm.clusters import find_component_roots, propagate_component_min
from rowtide.llm.frames import lookup
from rowtide.llm.product_code import ProductCode, design_codes, find_matching_filters
from rowtide.runtime import materialize

MIN_COSINE = 0.93
RECALL = 0.99
SLICE_ROWS = 512

_VECTORS_PER_BATCH = 1024
_FILTERS_PER_BATCH = 1024


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL,
    slice_rows: int = SLICE_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Return `n_links`, `component_id` and `kept` for each (`vec_id`, `embedding`, `label`) row.

    Two rows with the same label and length are linked if they share a filter and their cosine
    similarity, in double precision, is at least `min_cosine`. `recall` is the fraction of pairs the
    filters find at that threshold; it is higher for more similar pairs. `component_id` is the
    minimum `vec_id` in the connected component.

    A row has no links if its label is null, or its vector is null, empty, zero or contains a null
    or non-finite value. Duplicate rows count as separate vectors and link to each other. A row with
    a null id can link, but never supplies a component id and is not kept. Other columns are ignored.
    """
    is_float32 = embeddings.schema["embedding"].dataType.elementType == FloatType()
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    df = embeddings.select(
        F.col("vec_id").cast("bigint"), "label", vector.alias("embedding")
    )
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        F.isnotnull("label") & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    nodes = (
        df.filter(is_valid)
        .groupBy("label", "embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("component_id"))
    )
    node_cols = {"node": F.monotonically_increasing_id(), "length": F.size("embedding")}
    nodes = materialize(nodes.withColumns(node_cols), "vectors")

    group_sizes = nodes.groupBy("label", "length").count()
    max_length, max_group_size = group_sizes.agg(
        F.max("length"), F.max("count")
    ).first()
    codes = design_codes(max_length or 1, max_group_size or 0, min_cosine, recall, seed)
    node_filters = materialize(_assign_filters(nodes, codes), "filters")

    bucket_keys = ["label", "length", "filter"]
    members = node_filters.select(
        "node", "label", "length", F.explode("filters").alias("filter")
    )
    members = _with_vectors(drop_singleton_buckets(members, bucket_keys), nodes)
    verify = partial(_verify_candidate_pairs, min_cosine)
    edges = compare_in_cells(
        members, bucket_keys, slice_rows, verify, ["a", "b", "links"]
    )
    edges = materialize(edges, "links")

    degrees = edges.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    hashed_nodes = nodes.select(
        "node", "copies", "component_id", _digest().alias("digest")
    )
    results = propagate_component_min(hashed_nodes, edges, "component_id").join(
        degrees, "node", "left"
    )
    hashed_rows = df.select("vec_id", F.when(is_valid, _digest()).alias("digest"))
    n_links = F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))
    component = F.coalesce("component_id", "vec_id")
    return lookup(hashed_rows, results, ["digest"], "left").select(
        "vec_id",
        n_links.alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )


def _digest() -> Column:
    """Hash the label and vector into a 128-bit join key, to avoid shuffling the vector."""
    halves = (
        F.xxhash64(F.lit(half), "label", "embedding").alias(half)
        for half in ("high", "low")
    )
    return F.struct(*halves)


def _assign_filters(nodes: DataFrame, codes: Sequence[ProductCode]) -> DataFrame:
    """Return each node with its `label`, `length` and matching `filters`."""

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length in pc.unique(batch["length"]).to_pylist():
                same_length = batch.filter(pc.equal(batch["length"], length))
                for start in range(0, len(same_length), _VECTORS_PER_BATCH):
                    yield decode_chunk(
                        same_length[start : start + _VECTORS_PER_BATCH], length
                    )

    def decode_chunk(chunk: pa.RecordBatch, length: int) -> pa.RecordBatch:
        values = chunk["embedding"].flatten().to_numpy()
        filters, offsets = find_matching_filters(
            codes, _rescale_vectors(values.reshape(-1, length))
        )
        filter_lists = pa.ListArray.from_arrays(offsets.astype(np.int32), filters)
        return chunk.drop_columns("embedding").append_column("filters", filter_lists)

    df = nodes.select("node", "label", "length", "embedding")
    schema = f"{df.drop('embedding').schema.toDDL()}, filters array<bigint>"
    return df.mapInArrow(decode_partition, schema)


def _with_vectors(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join each member of a shared filter to its vector and its `earlier` shared filters.

    A singleton filter cannot produce a candidate pair, so those are left out of the shuffle.
    """
    shared_filters = F.sort_array(
        F.collect_list(F.struct("filter", "population"))
    ).alias("shared")
    return (
        members.groupBy("node")
        .agg(shared_filters)
        .join(nodes, "node")
        .select("*", F.posexplode("shared").alias("rank", "here"))
        .select(
            *("node", "label", "length", "copies", "embedding", "here.*"),
            F.slice("shared.filter", 1, F.col("rank")).alias("earlier"),
        )
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two so that squares do not overflow or underflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)


def _verify_candidate_pairs(
    min_cosine: float, cell: Arrays, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, ...] | None:
    """Return each matched node, its local component root and its matching row count in the cell."""
    nodes, copies = cell["node"], cell["copies"]
    vectors = _rescale_vectors(np.stack(cell["embedding"]))
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    is_match = (
        vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        >= min_cosine
    )
    if right is left:
        is_match &= left[:, None] < right
    if not is_match.any():
        return None
    i, j = np.nonzero(is_match & ~_shares_earlier_filter(cell, left, right))
    a, b = left[i], right[j]
    degrees = np.bincount(a, copies[b], len(nodes)) + np.bincount(
        b, copies[a], len(nodes)
    )
    matched = np.flatnonzero(degrees)
    roots = find_component_roots(len(nodes), a, b)
    return nodes[matched], nodes[roots[matched]], degrees[matched].astype(np.int64)


def _shares_earlier_filter(
    cell: Arrays, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Flag pairs that also share a lower-numbered filter, so each counts only in its first one."""
    counts = [len(filters) for filters in cell["earlier"]]
    row_indices = np.repeat(np.arange(len(counts)), counts)
    unique_filters, col_indices = np.unique(
        np.concatenate(cell["earlier"]), return_inverse=True
    )
    shares_filter = np.zeros((len(left), len(right)), bool)
    for start in range(0, len(unique_filters), _FILTERS_PER_BATCH):
        width = min(_FILTERS_PER_BATCH, len(unique_filters) - start)
        in_batch = (col_indices >= start) & (col_indices < start + width)
        membership = np.zeros((len(counts), width), np.float32)
        membership[row_indices[in_batch], col_indices[in_batch] - start] = 1
        shares_filter |= membership[left] @ membership[right].T > 0
    return shares_filter
