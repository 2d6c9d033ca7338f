"""Exact, level-wise frequent itemset mining with a maximum itemset size.

MLlib's FP-growth has no size limit, so a few baskets that share forty items would make it enumerate
2**40 itemsets. Here a basket only extends itemsets already known to be frequent, and only with
items that are frequent after the same prefix. Candidates are aggregated without being materialized.

Each item has a bitmask with one bit for each of the widest baskets (those with the most items). The
bit count of the masks' intersection is an itemset's support in those baskets. A wide basket
therefore emits only candidates that are frequent in wide baskets alone; any other frequent itemset
is found through a smaller basket. The itemsets that a basket still has to combine are split into
blocks, and the block pairs are distributed across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.operators.frames import union_all
from rowtide.operators.skew import find_hot_keys, lookup_join
from rowtide.runtime import materialize

WIDE_BASKET = 16
BLOCK_SETS = 256

_WIDE_BASKET_BITS = 63


def find_frequent_itemsets(
    basket_items_df: DataFrame,
    min_baskets: int,
    max_size: int,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Find the itemsets of 2 to `max_size` items that occur in at least `min_baskets` baskets.

    Expects `basket` and `item` columns. Returns the sorted `items`, their support count `baskets`,
    and `lift`: the observed support divided by the support expected if the items were independent.
    """
    if max_size < 2 or min_baskets < 1:
        raise ValueError("max_size must be at least 2 and min_baskets at least 1")
    basket_items_df = materialize(
        basket_items_df.select("basket", "item").dropna().distinct(), "basket-lines"
    )
    basket_sizes_df = basket_items_df.groupBy("basket").count()
    basket_count = basket_sizes_df.count()
    wide_baskets_df = basket_sizes_df.filter(F.col("count") > WIDE_BASKET).orderBy(
        F.desc("count"), "basket"
    )
    bit_index = _basket_bit_index(
        [row.basket for row in wide_baskets_df.take(_WIDE_BASKET_BITS)]
    )
    # Only the first wide basket that contains an itemset needs to emit it as a candidate.
    remaining_wide_count = F.bit_count(
        F.call_function("shiftright", F.col("in_wide"), bit_index)
    )
    should_emit = bit_index.isNull() | (remaining_wide_count >= min_baskets)

    basket_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    frequent_items_df = (
        basket_items_df.groupBy("item")
        .agg(
            F.count("*").alias("baskets"),
            F.bit_or(F.nvl(basket_mask, F.lit(0))).alias("in_wide"),
        )
        .filter(F.col("baskets") >= min_baskets)
        .select("item", "in_wide", (F.col("baskets") / basket_count).alias("share"))
    )
    hot_items = find_hot_keys(basket_items_df, ["item"])
    occurrences_df = lookup_join(
        basket_items_df, frequent_items_df, ["item"], "inner", hot_items
    ).withColumns({"items": F.array("item"), "by_chance": F.col("share")})

    level_dfs = []
    for size in range(2, max_size + 1):
        occurrences_df = materialize(
            occurrences_df.filter(should_emit), "frequent-occurrences"
        )
        candidates_df = _generate_candidates(occurrences_df, size, block_sets).filter(
            should_emit
        )
        frequent_itemsets_df = (
            candidates_df.groupBy("items")
            .agg(
                (F.count_if(bit_index.isNull()) + F.bit_count(F.max("in_wide"))).alias(
                    "baskets"
                ),
                F.max("by_chance").alias("by_chance"),
            )
            .filter(F.col("baskets") >= min_baskets)
        )
        if size < max_size:
            # Both join sides come directly from a shuffle, so AQE handles skewed itemsets.
            frequent_itemsets_df = materialize(frequent_itemsets_df, "frequent-sets")
            occurrences_df = candidates_df.join(frequent_itemsets_df, "items", "semi")
        level_dfs.append(frequent_itemsets_df)
    lift = F.col("baskets") / basket_count / F.col("by_chance")
    return union_all(level_dfs).select("items", "baskets", lift.alias("lift"))


def _basket_bit_index(wide_baskets: list) -> Column:
    """Return a basket's index in the bitmask, or null if it is not in `wide_baskets`."""
    position = (
        F.array_position(F.lit(wide_baskets), F.col("basket"))
        if wide_baskets
        else F.lit(0)
    )
    return F.when(position > 0, position - 1).cast("int")


def _generate_candidates(
    occurrences_df: DataFrame, size: int, block_sets: int
) -> DataFrame:
    """Within each basket, merge pairs of frequent itemsets that differ only in their last item."""
    prefix_keys = ["basket", "prefix"]
    block_pair_keys = ["basket", "prefix", "low", "high"]
    itemsets_df = occurrences_df.withColumn("prefix", F.slice("items", 1, size - 2))
    large_groups_df = (
        itemsets_df.groupBy(*prefix_keys).count().filter(F.col("count") > block_sets)
    )
    num_blocks = F.coalesce(F.ceil(F.col("count") / block_sets), F.lit(1))
    # Use a fixed partition count, since a small input here can expand into a huge number of pairs.
    num_partitions = int(
        occurrences_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    itemset = F.struct("items", "in_wide", "share", "by_chance", "block")
    block_pairs_df = (
        lookup_join(
            itemsets_df,
            large_groups_df,
            prefix_keys,
            "left",
            find_hot_keys(itemsets_df, prefix_keys),
        )
        .withColumn("block", F.pmod(F.hash("items"), num_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .repartition(num_partitions, *block_pair_keys)
        .groupBy(*block_pair_keys)
        .agg(F.sort_array(F.collect_list(itemset)).alias("sets"))
    )
    following_itemsets = F.slice("sets", F.col("index") + 2, F.size("sets"))
    left, right = F.col("left"), F.col("right")
    return (
        block_pairs_df.select("*", F.posexplode("sets").alias("index", "left"))
        .select(
            "basket",
            "low",
            "high",
            "left",
            F.explode(following_itemsets).alias("right"),
        )
        .filter((F.col("low") == F.col("high")) | (left["block"] != right["block"]))
        .select(
            "basket",
            F.array_append(left["items"], F.element_at(right["items"], -1)).alias(
                "items"
            ),
            left["in_wide"].bitwiseAND(right["in_wide"]).alias("in_wide"),
            right["share"].alias("share"),
            (left["by_chance"] * right["share"]).alias("by_chance"),
        )
    )
