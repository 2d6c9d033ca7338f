"""Ingest pending messages and envelopes and publish the models in a single run."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators.frames import union_all
from rowtide.plans.landing.lake import Lake
from rowtide.plans.models.build import publish_models
from rowtide.plans.models.definitions import model_layers
from rowtide.plans.models.history import BuildHistory
from rowtide.runtime import run_concurrently, resolve_output_folder
from rowtide.shop import CAPTURED_TABLES
from rowtide.sources.broker import StreamOptions, read_message_stream
from rowtide.sources.dataset import ENVELOPES
from rowtide.sources.day_log import copy_of_raw_log
from rowtide.sources.saved_table import SavedTable
from rowtide.streaming.ingest import ingest, ingest_envelopes

# The key, main count and main amount columns of each metric table.
HEADLINE_COLUMNS = {
    "daily_revenue": ("date", "order_count", "revenue_usd"),
    "order_funnel": ("status", "order_count", "revenue_usd"),
    "customer_ltv": ("id", "total_orders", "lifetime_value_usd"),
    "revenue_by_city": ("city", "orders", "revenue_usd"),
    "top_products": ("product_id", "units_sold", "revenue_usd"),
}


def read_published_metrics(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Union all metric tables into one schema, reading Parquet by path as any consumer would."""
    return union_all(
        spark.read.parquet(f"{warehouse_dir}/{model}").select(
            F.lit(model).alias("model"),
            F.col(key_col).cast("string").alias("row_key"),
            F.col(count_col).alias("quantity"),
            F.col(amount_col).alias("amount_usd"),
        )
        for model, (key_col, count_col, amount_col) in HEADLINE_COLUMNS.items()
    )


def changes_to_published_models(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Publish all models from the raw logs, then after message and after envelope ingestion.

    Works on copies of the logs under `target` and publishes each model at `target/NAME`. A metrics
    snapshot of each build is saved and returned. A rerun keeps the first two snapshots, ingests
    any new data and repeats the final build.
    """
    folder = resolve_output_folder(spark, target)
    options = replace(options, continuous=False)
    run_concurrently(
        spark,
        (
            partial(copy_of_raw_log, spark, data_dir, folder, spec)
            for spec in CAPTURED_TABLES
        ),
    )
    lake = Lake(spark, folder, CAPTURED_TABLES)

    def run_build(build_number: int, is_last: bool = False) -> DataFrame:
        snapshot = SavedTable(spark, f"{folder}/figures_of_build_{build_number}")
        if is_last or not snapshot.exists():
            with BuildHistory(spark, folder).run():
                publish_models(spark, folder, folder, model_layers())
            snapshot.replace(read_published_metrics(spark, folder))
        return snapshot.read().select(F.lit(build_number).alias("build"), "*")

    initial_metrics = run_build(1)
    ingest(read_message_stream(spark, data_dir, options), lake, options)
    metrics_after_messages = run_build(2)
    ingest_envelopes(
        read_message_stream(spark, data_dir, options, table=ENVELOPES), lake, options
    )
    return union_all(
        [initial_metrics, metrics_after_messages, run_build(3, is_last=True)]
    )
