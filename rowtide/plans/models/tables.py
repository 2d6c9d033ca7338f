"""Jobs that build one model from the raw logs and publish it, overwriting the previous version.

With `deletes="ignore"` (the default), a deleted row is retained with its last row image, so a
cancelled order still counts as booked revenue. With `deletes="apply"`, deleted rows are excluded.
"""

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators.versions import IGNORE_DELETES
from rowtide.plans.models.definitions import CENTS, model_layers
from rowtide.shop import CAPTURED_TABLES
from rowtide.sources.dataset import read_raw
from rowtide.sources.saved_table import publish


def derive_table(
    spark: SparkSession, data_dir: str, name: str, deletes: str = IGNORE_DELETES
) -> DataFrame:
    """Return the named raw table or model as a single unpublished query plan over the raw logs."""
    return derive_table_with_cents(spark, data_dir, name, deletes).drop(CENTS)


def derive_table_with_cents(
    spark: SparkSession, data_dir: str, name: str, deletes: str = IGNORE_DELETES
) -> DataFrame:
    """Like `derive_table`, but keep the exact `cents` column if the model has one."""
    for spec in CAPTURED_TABLES:
        if spec.raw_name == name:
            return read_raw(spark, data_dir, spec)
    model = {model.name: model for layer in model_layers(deletes) for model in layer}[
        name
    ]
    inputs = {
        source: derive_table_with_cents(spark, data_dir, source, deletes)
        for source in model.inputs
    }
    return model.exactly(inputs)


def cleaned_orders(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    deletes: str = IGNORE_DELETES,
) -> DataFrame:
    """Publish `orders`: each order's latest version by LSN, with its total in dollars."""
    return publish(derive_table(spark, data_dir, "orders", deletes), target, "orders")


def cleaned_customers(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    deletes: str = IGNORE_DELETES,
) -> DataFrame:
    """Publish `customers`: each customer's latest version by LSN."""
    return publish(
        derive_table(spark, data_dir, "customers", deletes), target, "customers"
    )


def daily_revenue(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    deletes: str = IGNORE_DELETES,
) -> DataFrame:
    """Publish daily order count, revenue, average order value, unique customers and deliveries."""
    return publish(
        derive_table(spark, data_dir, "daily_revenue", deletes), target, "daily_revenue"
    )


def order_funnel(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    deletes: str = IGNORE_DELETES,
) -> DataFrame:
    """Publish order count and revenue by current status."""
    return publish(
        derive_table(spark, data_dir, "order_funnel", deletes), target, "order_funnel"
    )


def customer_ltv(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    deletes: str = IGNORE_DELETES,
) -> DataFrame:
    """Publish each customer's lifetime value, counting delivered orders only."""
    return publish(
        derive_table(spark, data_dir, "customer_ltv", deletes), target, "customer_ltv"
    )


def revenue_by_city(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    deletes: str = IGNORE_DELETES,
) -> DataFrame:
    """Publish order count and revenue by the customer's current city."""
    return publish(
        derive_table(spark, data_dir, "revenue_by_city", deletes),
        target,
        "revenue_by_city",
    )


def top_products(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    deletes: str = IGNORE_DELETES,
) -> DataFrame:
    """Publish units sold and revenue for each product with sales."""
    return publish(
        derive_table(spark, data_dir, "top_products", deletes), target, "top_products"
    )
