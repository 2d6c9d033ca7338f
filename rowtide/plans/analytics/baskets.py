"""Market basket analysis of products that are ordered together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators.itemsets import find_frequent_itemsets
from rowtide.operators.skew import find_hot_keys, lookup_join
from rowtide.operators.versions import current_rows
from rowtide.shop import ORDER_ITEMS, ORDERS
from rowtide.sources.dataset import read_raw


def frequent_product_sets(
    spark: SparkSession, data_dir: str, min_baskets: int = 5, max_size: int = 4
) -> DataFrame:
    """Find sets of 2 to `max_size` products that occur in at least `min_baskets` current orders.

    A `lift` above 1 means that they are ordered together more often than expected by chance.
    """
    item_log = read_raw(spark, data_dir, ORDER_ITEMS)
    items = current_rows(item_log, ORDER_ITEMS, ["order_id", "product_id"])
    orders = current_rows(read_raw(spark, data_dir, ORDERS), ORDERS, columns=[])
    line_items = lookup_join(
        items,
        orders.select(F.col("id").alias("order_id")),
        ["order_id"],
        "inner",
        find_hot_keys(item_log, ["order_id"]),
    )
    baskets = line_items.withColumnsRenamed(
        {"order_id": "basket", "product_id": "item"}
    )
    itemsets = find_frequent_itemsets(baskets, min_baskets, max_size)
    return itemsets.withColumnRenamed("items", "product_ids")
