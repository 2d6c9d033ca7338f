"""Incremental revenue aggregates. Micro-batches never reread the raw logs or earlier messages."""

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators.frames import create_empty_df
from rowtide.plans.replication.totals import CityRevenue, DailyRevenue
from rowtide.runtime import resolve_output_folder
from rowtide.shop import CUSTOMERS, ORDERS
from rowtide.sources.broker import StreamOptions
from rowtide.sources.dataset import read_raw
from rowtide.streaming.runner import SEED, consume_changes


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain revenue by date and status, retracting old amounts of updated or deleted orders."""
    folder = f"{resolve_output_folder(spark, target)}/revenue_by_date_and_status"
    revenue = DailyRevenue(spark, folder, ["date", "status"])
    consume_changes(spark, data_dir, [ORDERS], revenue.apply, folder, options)
    if not revenue.exists():
        revenue.apply(create_empty_df(spark, ORDERS.raw_schema), SEED)
    return revenue.read()


def stream_revenue_by_city(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Seed revenue by city from the raw logs, then update it from order and customer changes."""
    folder = f"{resolve_output_folder(spark, target)}/city_revenue"
    specs = [ORDERS, CUSTOMERS]
    revenue = CityRevenue(spark, folder)
    if not revenue.exists():
        revenue.apply(*(read_raw(spark, data_dir, spec) for spec in specs), SEED)
    consume_changes(spark, data_dir, specs, revenue.apply, folder, options)
    return revenue.read()
