"""Connected components by randomised contraction.

In each iteration, every node picks a representative: the neighbour (or itself) with the lowest hash
under a new seed. The graph is then contracted onto those representatives. It shrinks by a constant
factor in expectation, so a chain of any length takes a logarithmic number of iterations, and fully
contracted components drop out immediately. See
Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.structs import named_struct
from rowtide.operators.skew import HotKeys, find_hot_keys, lookup_join
from rowtide.runtime import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return `node` and `component` for each node connected to another by an edge (`a`, `b`).

    The component ID is an arbitrary node of the component. Each iteration is materialized to shared
    storage, which truncates lineage and limits recomputation after executor loss to one iteration.
    """
    edges_df = _deduplicate_edges(edges_df)
    iterations: list[tuple[DataFrame, HotKeys]] = []
    while not edges_df.isEmpty():
        seed = F.lit(len(iterations))
        min_endpoint = F.least(
            *(
                named_struct(rank=F.xxhash64(seed, endpoint), node=F.col(endpoint))
                for endpoint in "ab"
            )
        )
        endpoints_df = edges_df.select(
            F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("first")
        )
        representatives_df = materialize(
            endpoints_df.groupBy("node").agg(F.min("first")["node"].alias("component")),
            "leaders",
        )
        hot_keys = find_hot_keys(endpoints_df, ["node"])
        iterations.append((representatives_df, hot_keys))
        edges_df = _deduplicate_edges(
            _relabel(
                _relabel(edges_df, "a", representatives_df, hot_keys),
                "b",
                representatives_df,
                hot_keys,
            )
        )

    labels_df = edges_df.toDF("node", "component")
    for representatives_df, hot_keys in reversed(iterations):
        labels_df = _relabel(representatives_df, "component", labels_df, hot_keys)
    return labels_df


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    normalized_df = edges_df.filter(F.col("a") != F.col("b")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(normalized_df.distinct(), "links")


def _relabel(
    df: DataFrame, column: str, labels_df: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Replace each node in `column` with its component ID, leaving unmatched nodes unchanged."""
    mapping_df = labels_df.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    joined_df = lookup_join(df, mapping_df, [column], "left", hot_keys)
    return joined_df.withColumn(column, F.coalesce("_label", column)).select(
        *df.columns
    )
