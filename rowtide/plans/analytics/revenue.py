"""Revenue breakdowns that cannot be derived from the metric tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.money import (
    line_cents,
    try_narrow_to_bigint,
    sum_or_zero,
    widen_to_decimal,
)
from rowtide.operators.skew import find_hot_keys, lookup_join
from rowtide.operators.timeline import as_of_join
from rowtide.operators.versions import (
    build_change_struct,
    current_rows,
    filter_valid_changes,
)
from rowtide.shop import CUSTOMERS, ORDER_FACT_COLUMNS, ORDER_ITEMS, ORDERS, PRODUCTS
from rowtide.sources.dataset import read_raw


def deleted_revenue_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each day's booked revenue comes from orders that were later deleted.

    The models overstate revenue by this amount when they ignore deletes.
    """
    change = F.col("change")
    is_delete = F.col("change.is_deleted")
    orders = (
        read_raw(spark, data_dir, ORDERS)
        .select("id", build_change_struct(ORDERS, ORDER_FACT_COLUMNS).alias("change"))
        .groupBy("id")
        .agg(
            F.max(F.when(~is_delete, change)).alias("image"),
            F.max(F.when(is_delete & F.col("id").isNotNull(), change)).alias(
                "deletion"
            ),
        )
        .filter(F.col("image").isNotNull())
    )
    is_order_deleted = F.col("deletion") > F.col("image")
    cents = F.col("image.total_cents")
    return (
        orders.groupBy(F.col("image.created_at").cast("date").alias("date"))
        .agg(
            F.count("*").alias("booked_orders"),
            sum_or_zero(cents).alias("booked_cents"),
            F.count_if(is_order_deleted).alias("deleted_orders"),
            sum_or_zero(F.when(is_order_deleted, cents)).alias("deleted_cents"),
        )
        .withColumn("deleted_share", F.try_divide("deleted_cents", "booked_cents"))
    )


def with_city_as_of(
    orders: DataFrame, time_col: str, customer_log: DataFrame, outline: DataFrame
) -> DataFrame:
    """Add the customer's `city` as of each order's `time_col`; null if unknown or deleted then.

    Customer changes are filtered by commit time, then the latest in change order is used. `outline`
    is a cheap sampling proxy for `orders`, with `id`, `customer_id` and `time_col`.
    """
    customer_versions = filter_valid_changes(customer_log, CUSTOMERS).select(
        F.col("id").alias("customer_id"),
        F.col("_source_ts").alias(time_col),
        build_change_struct(CUSTOMERS, ["city"]).alias("customer"),
    )
    joined = as_of_join(
        orders,
        customer_versions,
        key="customer_id",
        position=time_col,
        value="customer",
        probe_id="id",
        outlines=(outline, customer_versions),
    )
    city = F.when(~F.col("customer.is_deleted"), F.col("customer.city"))
    return joined.withColumn("city", city).drop("customer")


def revenue_by_city_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate current orders and their revenue by the customer's city at order time."""
    log = read_raw(spark, data_dir, ORDERS)
    orders = current_rows(log, ORDERS, ORDER_FACT_COLUMNS).select(
        "id", *ORDER_FACT_COLUMNS
    )
    orders_with_city = with_city_as_of(
        orders, "created_at", read_raw(spark, data_dir, CUSTOMERS), outline=log
    )
    return orders_with_city.groupBy("city").agg(
        F.count("*").alias("orders"), sum_or_zero("total_cents").alias("revenue_cents")
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate item sales by month, category and city, with every subtotal.

    `rollup_level` is a bitmask of the rolled-up dimensions: 4 for month, 2 for category, 1 for city.

    An order has one month and one city, so only category can double-count it. Category is therefore
    rolled up per order first; distinct order counts then become plain counts, and the other
    subtotals are computed from the small aggregate instead of from eight copies of every line item.
    """
    order_log = read_raw(spark, data_dir, ORDERS)
    item_log = read_raw(spark, data_dir, ORDER_ITEMS)
    categories = current_rows(
        read_raw(spark, data_dir, PRODUCTS), PRODUCTS, ["category"]
    ).select(F.col("id").alias("product_id"), "category")
    cities = current_rows(
        read_raw(spark, data_dir, CUSTOMERS), CUSTOMERS, ["city"]
    ).select(F.col("id").alias("customer_id"), "city")
    orders = current_rows(order_log, ORDERS, ORDER_FACT_COLUMNS).select(
        F.col("id").alias("order_id"),
        "customer_id",
        F.trunc(F.col("created_at").cast("date"), "month").alias("month"),
    )

    items = current_rows(item_log, ORDER_ITEMS).filter(F.col("order_id").isNotNull())
    hot_products = find_hot_keys(item_log, ["product_id"])
    order_totals = (
        lookup_join(items, categories, ["product_id"], "left", hot_products)
        .groupingSets([["order_id", "category"], ["order_id"]], "order_id", "category")
        .agg(
            F.grouping("category").alias("all_categories"),
            F.sum(widen_to_decimal(F.col("quantity"))).alias("units"),
            F.sum(line_cents()).alias("revenue_cents"),
        )
        .join(orders, "order_id")
        .withColumn("orders", F.lit(1))
    )
    totals = [
        sum_or_zero(name).alias(name) for name in ("orders", "units", "revenue_cents")
    ]
    hot_customers = find_hot_keys(order_log, ["customer_id"])
    category_cols = ["category", "all_categories"]
    grouping_sets = (["month", "city"], ["month"], ["city"], [])
    level = F.grouping("month") * 4 + F.col("all_categories") * 2 + F.grouping("city")
    return (
        lookup_join(order_totals, cities, ["customer_id"], "left", hot_customers)
        .groupBy(*category_cols, "month", "city")
        .agg(*totals)
        .groupingSets(
            [category_cols + cols for cols in grouping_sets],
            *category_cols,
            "month",
            "city"
        )
        .agg(level.cast("int").alias("rollup_level"), *totals)
        .select(
            "rollup_level",
            "month",
            "category",
            "city",
            "orders",
            "units",
            "revenue_cents",
        )
        .withColumns(
            {
                name: try_narrow_to_bigint(F.col(name))
                for name in ("units", "revenue_cents")
            }
        )
    )
