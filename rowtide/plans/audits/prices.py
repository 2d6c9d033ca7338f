"""Audit order item prices against the list price in effect at the time of sale."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators.timeline import as_of_join
from rowtide.operators.versions import (
    build_change_struct,
    deduplicate_history,
    filter_valid_changes,
)
from rowtide.shop import ORDER_ITEMS, PRODUCTS
from rowtide.sources.dataset import read_raw


def item_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current order items whose price differs from the list price at the time of sale.

    The time of sale is the item's first LSN. The join compares LSNs rather than timestamps, since
    both tables share the source's transaction log.
    """
    item_log = filter_valid_changes(read_raw(spark, data_dir, ORDER_ITEMS), ORDER_ITEMS)
    sold_items = (
        item_log.select(
            "id", "_source_lsn", build_change_struct(ORDER_ITEMS).alias("item")
        )
        .groupBy("id")
        .agg(F.min("_source_lsn").alias("_source_lsn"), F.max("item").alias("item"))
        .filter(~F.col("item.is_deleted"))
        .select(
            "id", "_source_lsn", "item.product_id", "item.quantity", "item.price_cents"
        )
        .dropna(subset=["_source_lsn", "product_id", "price_cents"])
    )

    product_log = read_raw(spark, data_dir, PRODUCTS)
    list_cents = F.when(~F.col("is_deleted"), F.col("price_cents")).alias("cents")
    price_history = deduplicate_history(product_log, PRODUCTS).select(
        F.col("id").alias("product_id"),
        "_source_lsn",
        F.struct("_source_lsn", list_cents).alias("listed"),
    )
    priced_items = as_of_join(
        sold_items,
        price_history,
        key="product_id",
        position="_source_lsn",
        value="listed",
        probe_id="id",
        outlines=(item_log, product_log.withColumnRenamed("id", "product_id")),
    )
    paid_price = F.col("price_cents")
    list_price = F.col("listed.cents")
    return priced_items.filter(paid_price != list_price).select(
        F.col("id").alias("item_id"),
        "product_id",
        F.col("_source_lsn").alias("sold_lsn"),
        "quantity",
        paid_price.alias("paid_cents"),
        list_price.alias("list_cents"),
        (F.col("quantity") * (list_price - paid_price)).alias("discount_cents"),
    )
