"""Definitions of the two cleaned tables and five metric tables, as functions of their inputs.

Metrics pre-aggregate facts to one row per customer or product before joining, so hot keys such as
a guest account or a best-selling product do not skew the join.

A model may carry an exact `cents` column alongside its dollar amounts. Rankings and unpublished
plans use this column, and it is dropped from published tables.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.money import (
    dollars_to_cents,
    cents_to_dollars,
    line_cents,
    mean_dollars,
    widen_to_decimal,
)
from rowtide.operators.checks import NotNull, Relationship, Unique
from rowtide.operators.versions import IGNORE_DELETES, resolve_latest_state
from rowtide.shop import (
    CUSTOMERS,
    DELIVERED,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    STATUS_FLOW,
    status_to_stage,
)

CENTS = "cents"


def orders(orders_raw: DataFrame, deletes: str = IGNORE_DELETES) -> DataFrame:
    """Return the latest version of each order, with its total in dollars."""
    columns = ["customer_id", "status", "total_cents", "created_at"]
    return resolve_latest_state(orders_raw, ORDERS, deletes, columns).select(
        "id",
        "customer_id",
        "status",
        cents_to_dollars(F.col("total_cents")).alias("total_usd"),
        "created_at",
        "_source_lsn",
        F.col("_event_ts").alias("last_updated"),
        F.col("total_cents").alias(CENTS),
    )


def customers(customers_raw: DataFrame, deletes: str = IGNORE_DELETES) -> DataFrame:
    """Return the latest version of each customer."""
    return resolve_latest_state(customers_raw, CUSTOMERS, deletes).select(
        *CUSTOMERS.columns, "_source_lsn", F.col("_event_ts").alias("last_updated")
    )


def _total_cents(orders: DataFrame) -> Column:
    cents = (
        F.col(CENTS)
        if CENTS in orders.columns
        else dollars_to_cents(F.col("total_usd"))
    )
    return F.sum(widen_to_decimal(cents))


def _avg_order_value(orders: DataFrame) -> Column:
    return mean_dollars(_total_cents(orders), F.count("total_usd"))


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate orders, revenue, average order value, customers and deliveries by order date."""
    return orders.groupBy(F.col("created_at").cast("date").alias("date")).agg(
        F.count("*").alias("order_count"),
        cents_to_dollars(_total_cents(orders)).alias("revenue_usd"),
        _avg_order_value(orders).alias("avg_order_value"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_if(F.col("status") == DELIVERED).alias("delivered_orders"),
    )


def order_funnel(orders: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by status. Statuses not in `STATUS_FLOW` get the last `stage`."""
    by_status = orders.groupBy("status").agg(
        F.count("*").alias("order_count"),
        cents_to_dollars(_total_cents(orders)).alias("revenue_usd"),
    )
    stage = F.coalesce(status_to_stage(F.col("status")), F.lit(len(STATUS_FLOW) + 1))
    return by_status.withColumn("stage", stage)


def customer_ltv(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute customer lifetime value from delivered orders, excluding customers with none."""
    delivered_totals = (
        orders.filter(F.col("status") == DELIVERED)
        .groupBy(F.col("customer_id").alias("buyer"))
        .agg(
            F.count("id").alias("total_orders"),
            cents_to_dollars(_total_cents(orders)).alias("lifetime_value_usd"),
            _avg_order_value(orders).alias("avg_order_value"),
            F.max("created_at").alias("last_order_at"),
            _total_cents(orders).alias(CENTS),
        )
        .withColumnRenamed("buyer", "id")
    )
    return customers.select("id", "name", "email", "city").join(delivered_totals, "id")


def revenue_by_city(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate orders of any status by the customer's latest city.

    When a customer moves, their past orders are attributed to the new city.
    """
    per_customer = orders.groupBy("customer_id").agg(
        F.count("id").alias("orders"), _total_cents(orders).alias(CENTS)
    )
    cities = customers.filter(F.col("city").isNotNull()).withColumnRenamed(
        "id", "customer_id"
    )
    return (
        per_customer.join(cities, "customer_id")
        .groupBy("city")
        .agg(F.sum("orders").alias("orders"), F.sum(CENTS).alias(CENTS))
        .withColumn("revenue_usd", cents_to_dollars(F.col(CENTS)))
    )


def top_products(
    order_items_raw: DataFrame, products_raw: DataFrame, deletes: str = IGNORE_DELETES
) -> DataFrame:
    """Aggregate units sold and revenue at the prices paid, for each product with sales."""
    sales = (
        resolve_latest_state(order_items_raw, ORDER_ITEMS, deletes)
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units_sold"), F.sum(line_cents()).alias(CENTS))
        .withColumn("revenue_usd", cents_to_dollars(F.col(CENTS)))
    )
    products = resolve_latest_state(
        products_raw, PRODUCTS, deletes, ["name", "category"]
    ).select(
        F.col("id").alias("product_id"), F.col("name").alias("product_name"), "category"
    )
    return products.join(sales, "product_id")


@dataclass(frozen=True)
class Model:
    """A derived table: its name, its input table names and the transformation that builds it."""

    name: str
    inputs: tuple[str, ...]
    define: Callable[..., DataFrame]

    def exactly(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        return self.define(*(tables[name] for name in self.inputs))

    def over(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Build the model with its published schema, which omits the `cents` column."""
        return self.exactly(tables).drop(CENTS)


Layers = Sequence[Sequence[Model]]


def model_layers(deletes: str = IGNORE_DELETES) -> Layers:
    """Return the seven models in layers. Each depends only on raw tables and earlier layers."""
    sales_inputs = (ORDER_ITEMS.raw_name, PRODUCTS.raw_name)
    return [
        [
            Model("orders", (ORDERS.raw_name,), partial(orders, deletes=deletes)),
            Model(
                "customers", (CUSTOMERS.raw_name,), partial(customers, deletes=deletes)
            ),
            Model("top_products", sales_inputs, partial(top_products, deletes=deletes)),
        ],
        [
            Model("daily_revenue", ("orders",), daily_revenue),
            Model("order_funnel", ("orders",), order_funnel),
            Model("customer_ltv", ("orders", "customers"), customer_ltv),
            Model("revenue_by_city", ("orders", "customers"), revenue_by_city),
        ],
    ]


# Data quality tests for a build. To add one, pass `[*MODEL_TESTS, NotNull("orders", "status")]`.
MODEL_TESTS = (
    NotNull("orders", "id"),
    Unique("orders", "id"),
    Relationship("orders", "customer_id", parent="customers"),
    NotNull("customers", "id"),
    Unique("customers", "id"),
    NotNull("daily_revenue", "date"),
    Unique("daily_revenue", "date"),
    NotNull("order_funnel", "status"),
    Unique("order_funnel", "status"),
    NotNull("customer_ltv", "id"),
    NotNull("revenue_by_city", "city"),
    Unique("revenue_by_city", "city"),
    NotNull("top_products", "product_id"),
    Unique("top_products", "product_id"),
)
