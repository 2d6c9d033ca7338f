"""Connected components of near-duplicate graphs, which contain dense clusters and large stars.

Each task contracts the components of its own edges to their minimum nodes. A node seen by several
tasks creates edges between their roots, and this much smaller edge set feeds the next iteration.
A dense cluster converges in one or two iterations, and a chain in a logarithmic number of them.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.frames import lookup
from rowtide.runtime import materialize

EDGES_PER_TASK = 1_000_000


def find_component_roots(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the minimum node reachable over edges `a` - `b` from each node below `num_nodes`."""
    roots = np.arange(num_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        unmerged = roots[a] != roots[b]
        a, b = roots[a[unmerged]], roots[b[unmerged]]
    return roots


def find_connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` with its `component`, the minimum node reachable from it.

    `edges` has the bigint endpoints `a` and `b`. Every iteration is materialized to the shared
    folder, so losing an executor recomputes at most part of one iteration.
    """
    iterations = []
    while True:
        contracted = _contract_local_components(edges, edges_per_task)
        # A node has at most one root per chunk of edges, regardless of its degree.
        grouped = contracted.groupBy("node").agg(
            F.sort_array(F.collect_set("root")).alias("roots")
        )
        roots = materialize(grouped, "roots")
        iterations.append(roots.select("node", F.col("roots")[0].alias("component")))
        root_edges = roots.select(
            F.col("roots")[0].alias("a"), F.explode("roots").alias("b")
        )
        root_edges = root_edges.filter(F.col("a") != F.col("b")).distinct()
        if not (num_edges := root_edges.count()):
            break
        edges = _partition_edges(
            root_edges, math.ceil(2 * num_edges / edges_per_task), seed=len(iterations)
        )

    labels = iterations.pop()
    for previous_labels in reversed(iterations):
        merged = lookup(
            previous_labels, labels.toDF("component", "merged"), ["component"], "left"
        )
        labels = merged.select(
            "node", F.coalesce("merged", "component").alias("component")
        )
    return labels


def propagate_component_min(
    nodes: DataFrame, edges: DataFrame, column: str
) -> DataFrame:
    """Replace `column` in `nodes` with its minimum over each `node`'s component."""
    labelled = materialize(
        find_connected_components(edges).join(nodes.select("node", column), "node"),
        "linked",
    )
    component_mins = labelled.groupBy("component").agg(F.min(column).alias("smallest"))
    node_mins = lookup(labelled, component_mins, ["component"], "inner").select(
        "node", "smallest"
    )
    joined = nodes.join(node_mins, "node", "left")
    return joined.withColumn(column, F.coalesce("smallest", column)).drop("smallest")


def _partition_edges(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    """Partition edges evenly, tending to co-locate shared endpoints; a hub spans partitions."""
    if num_partitions == 1:
        return edges.repartition(1)
    endpoint_hashes = [F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab"]
    sort_keys = [F.least(*endpoint_hashes), F.greatest(*endpoint_hashes)]
    return edges.repartitionByRange(num_partitions, *sort_keys).sortWithinPartitions(
        *sort_keys
    )


def _contract_local_components(edges: DataFrame, edges_per_task: int) -> DataFrame:
    def contract_chunk(chunk: np.ndarray) -> pa.RecordBatch:
        nodes, endpoints = np.unique(chunk, return_inverse=True)
        roots = find_component_roots(len(nodes), *endpoints.reshape(2, -1))
        return pa.record_batch({"node": nodes, "root": nodes[roots]})

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]))
            if sum(part.shape[1] for part in buffer) >= edges_per_task:
                yield contract_chunk(np.hstack(buffer))
                buffer = []
        if buffer:
            yield contract_chunk(np.hstack(buffer))

    return edges.select("a", "b").mapInArrow(
        contract_partition, "node bigint, root bigint"
    )
