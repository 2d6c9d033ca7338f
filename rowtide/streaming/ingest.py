"""Ingest CDC messages into the raw tables.

There is no watermark: late changes are always written to the partition for their commit date, and
their LSN determines precedence downstream. Duplicates sent by the source are preserved.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.defaults import DELIVERY_STARTS
from rowtide.operators.decode import filter_captured_tables, classify_messages
from rowtide.operators.envelopes import (
    INVALID,
    to_flat_messages,
    parse_envelopes,
    with_flat_value,
)
from rowtide.operators.frames import union_all
from rowtide.plans.landing.evolution import MAX_COLUMNS, EvolvingLake
from rowtide.plans.landing.lake import Lake
from rowtide.plans.models import definitions
from rowtide.runtime import cached, resolve_output_folder
from rowtide.shop import CAPTURED_TABLES, ORDERS, reorder_columns
from rowtide.sources.broker import (
    ONE_BATCH,
    StreamOptions,
    split_by_arrival_time,
    read_message_stream,
)
from rowtide.sources.dataset import MESSAGE_COLUMNS, table_path
from rowtide.sources.day_log import DatePartitionedLog, copy_of_raw_log
from rowtide.sources.saved_table import SavedTable, publish
from rowtide.specs import TableSpec, build_schema
from rowtide.streaming.runner import checkpoint_path, for_each_batch


def ingest(
    messages: DataFrame, lake: Lake, options: StreamOptions, name: str = "ingest"
) -> None:
    """Ingest a message stream exactly once, resuming from the checkpoint for `name`."""
    classified_df = classify_messages(messages, lake.specs)
    for_each_batch(
        classified_df, lake.land, checkpoint_path(lake.folder, name), options
    )


def ingest_envelopes(envelopes: DataFrame, lake: Lake, options: StreamOptions) -> None:
    """Flatten and ingest a stream of CDC envelopes, quarantining invalid ones unchanged."""
    path = table_path(lake.folder, "invalid_envelopes")
    quarantine = DatePartitionedLog(
        lake.spark, path, build_schema(MESSAGE_COLUMNS), "msg_ts"
    )

    def process_batch(batch_df: DataFrame, commit_id: str) -> None:
        with cached(batch_df):
            quarantine.append(batch_df.filter(F.col("kind") == INVALID), commit_id)
            messages = to_flat_messages(batch_df).select(*MESSAGE_COLUMNS)
            lake.land(classify_messages(messages, lake.specs), commit_id)

    flattened_df = with_flat_value(
        parse_envelopes(filter_captured_tables(envelopes, lake.specs))
    )
    for_each_batch(
        flattened_df, process_batch, checkpoint_path(lake.folder, "envelopes"), options
    )


def read_landed_rows(lake: Lake) -> DataFrame:
    """Union all of the lake's raw tables, recording each row's source in `raw_table`.

    An added column is renamed to TABLE__NAME if another table uses its name with a different type.
    """
    column_types = {
        name.lower(): data_type
        for spec in lake.specs
        for name, data_type in spec.columns.items()
    }
    column_types["raw_table"] = None
    tables = []
    for spec, log in lake.logs.items():
        conflict_renames = {
            field.name: f"{spec.name}__{field.name}"
            for field in log.schema
            if column_types.setdefault(field.name.lower(), field.dataType)
            != field.dataType
        }
        df = log.read().withColumnsRenamed(conflict_renames)
        tables.append(df.withColumn("raw_table", F.lit(spec.raw_name)))
    return reorder_columns(union_all(tables), "raw_table")


def ingest_change_stream(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    options: StreamOptions = StreamOptions(),
    specs: Sequence[TableSpec] = CAPTURED_TABLES,
) -> DataFrame:
    """Stream messages into typed, date-partitioned raw tables, quarantining invalid ones."""
    lake = Lake(spark, resolve_output_folder(spark, target), specs)
    ingest(read_message_stream(spark, data_dir, options), lake, options)
    return read_landed_rows(lake)


def ingest_with_schema_evolution(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    options: StreamOptions = StreamOptions(),
    specs: Sequence[TableSpec] = CAPTURED_TABLES,
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Stream messages into raw tables, evolving their schemas as the source adds columns.

    The stream fails if a table would exceed `max_columns`.
    """
    lake = EvolvingLake(spark, resolve_output_folder(spark, target), specs, max_columns)
    ingest(read_message_stream(spark, data_dir, options), lake, options)
    return read_landed_rows(lake)


def ingest_commit_record(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoffs: Sequence[datetime] = DELIVERY_STARTS,
    specs: Sequence[TableSpec] = CAPTURED_TABLES,
) -> DataFrame:
    """Ingest the broker log in batches split at arrival-time `cutoffs` and return the commits.

    `total_records` is the table's row count after a commit. `snapshot_count` is the cumulative
    number of commits across all tables, up to and including that commit's batch.
    """
    lake = Lake(spark, resolve_output_folder(spark, target), specs)
    classified_df = classify_messages(
        read_message_stream(spark, data_dir, ONE_BATCH), specs
    )
    for batch_id, batch_df in enumerate(
        split_by_arrival_time(classified_df, cutoffs), start=1
    ):
        checkpoint = checkpoint_path(lake.folder, f"batch-{batch_id}")
        for_each_batch(
            batch_df, partial(lake.land, batch=batch_id), checkpoint, ONE_BATCH
        )
    cumulative_window = Window.orderBy("batch")
    total_records = F.sum("summary.added_records").over(
        cumulative_window.partitionBy("table_name")
    )
    return lake.commits.read().select(
        *(
            "batch",
            "table_name",
            "commit_id",
            "committed_at",
            "commit_kind",
            "summary.*",
        ),
        total_records.alias("total_records"),
        F.count("*").over(cumulative_window).alias("snapshot_count"),
    )


def messages_to_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Ingest pending order messages, clean the orders and publish daily revenue in one run.

    The job works on a copy of the order log in `target` and always stops after processing the
    available messages. Tables are rebuilt only if the log has new commits since the last build.
    """
    folder = resolve_output_folder(spark, target)
    options = replace(options, continuous=False)
    log = copy_of_raw_log(spark, data_dir, folder, ORDERS)
    messages = filter_captured_tables(
        read_message_stream(spark, data_dir, options), [ORDERS]
    )
    ingest(messages, Lake(spark, folder, [ORDERS]), options, name="order_ingest")
    revenue_table = SavedTable(spark, f"{folder}/daily_revenue")
    source_version = " ".join(log.commits())
    if revenue_table.built_from() == source_version:
        return revenue_table.read()
    orders = publish(
        definitions.orders(log.read()).drop(definitions.CENTS), folder, "orders"
    )
    return revenue_table.replace(
        definitions.daily_revenue(orders), built_from=source_version
    )
