"""Exports for users and downstream systems: CSV files and nested order documents."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.defaults import LANDED_AS_OF
from rowtide.operators.frames import union_all
from rowtide.operators.skew import find_hot_keys, lookup_join
from rowtide.operators.versions import cleaned_rows, current_rows
from rowtide.plans.dashboard.live import live_revenue_by_day
from rowtide.plans.dashboard.periods import RANGE_KEYS, periods_at
from rowtide.runtime import run_concurrently, materialize, resolve_output_folder
from rowtide.shop import CUSTOMERS, ORDER_FACT_COLUMNS, ORDER_ITEMS, ORDERS, PRODUCTS
from rowtide.sources.csv_files import read_csv, write_csv
from rowtide.sources.dataset import read_raw
from rowtide.sources.saved_table import publish


def export_csv(df: DataFrame, folder: str, quote_all: bool = True) -> DataFrame:
    """Write a flat DataFrame to `folder` as CSV and return the data read back from the files."""
    write_csv(df, folder, quote_all)
    return read_csv(df.sparkSession, folder, df.schema)


def export_query_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export all cleaned customers as CSV, and read the files back."""
    customers = cleaned_rows(read_raw(spark, data_dir, CUSTOMERS), CUSTOMERS)
    folder = f"{resolve_output_folder(spark, target)}/customers.csv"
    return export_csv(customers.select(*CUSTOMERS.columns), folder)


def export_revenue_csv(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    ranges: Sequence[str] = RANGE_KEYS,
    as_of: datetime = LANDED_AS_OF,
) -> DataFrame:
    """Export each range's daily revenue to `revenue-RANGE.csv`, oldest first, and read it back."""
    folder = resolve_output_folder(spark, target)
    daily_revenue = materialize(
        live_revenue_by_day(spark, data_dir, ranges, as_of), "revenue-chart"
    )

    def export_range(range_key: str) -> DataFrame:
        range_df = daily_revenue.filter(F.col("range_key") == range_key).select(
            "date", "orders", F.col("revenue").alias("revenue_usd")
        )
        # One row per calendar day, so the data is small enough for a single sorted file.
        sorted_df = range_df.coalesce(1).sortWithinPartitions("date")
        exported_df = export_csv(
            sorted_df, f"{folder}/revenue-{range_key}.csv", quote_all=False
        )
        return exported_df.select(F.lit(range_key).alias("range_key"), "*")

    exports = (
        partial(export_range, period.range_key) for period in periods_at(as_of, ranges)
    )
    return union_all(run_concurrently(spark, exports))


def order_documents(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish one nested document per current order, with its customer and line items."""
    order_log = read_raw(spark, data_dir, ORDERS)
    item_log = read_raw(spark, data_dir, ORDER_ITEMS)
    products = current_rows(
        read_raw(spark, data_dir, PRODUCTS), PRODUCTS, ["name"]
    ).select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    customers = current_rows(
        read_raw(spark, data_dir, CUSTOMERS), CUSTOMERS, ["city"]
    ).select(
        F.col("id").alias("customer_id"), F.col("name").alias("customer_name"), "city"
    )

    orders = current_rows(order_log, ORDERS, ORDER_FACT_COLUMNS).select(
        "id", *ORDER_FACT_COLUMNS
    )
    items = current_rows(item_log, ORDER_ITEMS).withColumnRenamed("id", "item_id")
    if hot_order_keys := find_hot_keys(item_log, ["order_id"]):
        # Drop orphaned items first to avoid building a huge, unused array for a placeholder order id.
        order_ids = orders.select(F.col("id").alias("order_id"))
        items = lookup_join(items, order_ids, ["order_id"], "semi", hot_order_keys)

    line_item = F.struct(
        "item_id", "product_id", "product_name", "quantity", "price_cents"
    )
    hot_product_keys = find_hot_keys(item_log, ["product_id"])
    items_by_order = (
        lookup_join(items, products, ["product_id"], "left", hot_product_keys)
        .groupBy(F.col("order_id").alias("id"))
        .agg(F.sort_array(F.collect_list(line_item)).alias("lines"))
    )
    documents = lookup_join(
        orders.join(items_by_order, "id", "left"),
        customers,
        ["customer_id"],
        "left",
        find_hot_keys(order_log, ["customer_id"]),
    ).select(
        "id",
        "status",
        "total_cents",
        "created_at",
        "customer_id",
        "customer_name",
        "city",
        F.coalesce("lines", F.array()).alias("lines"),
    )
    return publish(documents, target, "order_documents")
