"""Top-N queries over the metric tables. Nulls rank last; ties are broken by ascending key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators.ranking import top_n
from rowtide.plans.models.definitions import CENTS
from rowtide.plans.models.tables import derive_table_with_cents
from rowtide.sources.saved_table import SavedTable


def _load_metric(
    spark: SparkSession, data_dir: str, warehouse: str | None, name: str
) -> DataFrame:
    """Read the published table from `warehouse` if given, or compute it from the raw logs."""
    if warehouse:
        return SavedTable(spark, f"{warehouse}/{name}").read()
    return derive_table_with_cents(spark, data_dir, name)


def _top_by_amount(
    df: DataFrame, count: int, usd_column: str, key_column: str
) -> DataFrame:
    """Return the top rows by exact cents, falling back to `usd_column` for published tables."""
    amount_column = CENTS if CENTS in df.columns else usd_column
    return top_n(df, count, F.desc(amount_column), F.asc(key_column)).drop(CENTS)


def recent_daily_revenue(
    spark: SparkSession, data_dir: str, count: int = 30, warehouse: str | None = None
) -> DataFrame:
    """Return daily revenue for the most recent `count` days that have orders."""
    return top_n(
        _load_metric(spark, data_dir, warehouse, "daily_revenue"), count, F.desc("date")
    )


def top_customers(
    spark: SparkSession, data_dir: str, count: int = 10, warehouse: str | None = None
) -> DataFrame:
    """Return the customers with the highest lifetime value."""
    customer_ltv = _load_metric(spark, data_dir, warehouse, "customer_ltv")
    return _top_by_amount(customer_ltv, count, "lifetime_value_usd", "id")


def top_n_products(
    spark: SparkSession, data_dir: str, count: int = 10, warehouse: str | None = None
) -> DataFrame:
    """Return the products with the highest revenue."""
    sales = _load_metric(spark, data_dir, warehouse, "top_products")
    return _top_by_amount(sales, count, "revenue_usd", "product_id")


def top_cities(
    spark: SparkSession, data_dir: str, count: int = 10, warehouse: str | None = None
) -> DataFrame:
    """Return the cities with the highest revenue."""
    cities = _load_metric(spark, data_dir, warehouse, "revenue_by_city")
    return _top_by_amount(cities, count, "revenue_usd", "city")
