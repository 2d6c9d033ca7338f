"""Pre-ingestion steps: initial table snapshots and CDC envelope flattening."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.defaults import DUMP_LSN, DUMP_TAKEN_AT
from rowtide.functions.times import millis_between
from rowtide.operators.decode import filter_captured_tables
from rowtide.operators.envelopes import (
    INVALID,
    to_flat_messages,
    parse_envelopes,
    with_flat_value,
)
from rowtide.operators.versions import snapshot_to_changes
from rowtide.runtime import run_concurrently, materialize, resolve_output_folder
from rowtide.shop import CAPTURED_TABLES, ORDERS
from rowtide.sources import dataset
from rowtide.sources.day_log import DatePartitionedLog, open_raw_log
from rowtide.sources.saved_table import SavedTable
from rowtide.specs import DELETE, INSERT, UPDATE, TableSpec


def load_snapshot(
    source_df: DataFrame, spec: TableSpec, lake_dir: str, taken_at: datetime, lsn: int
) -> DatePartitionedLog:
    """Append a source table's rows to its raw log as snapshot changes. Idempotent per LSN.

    `source_df` may be any DataFrame with the source columns, such as a partitioned JDBC read.
    """
    log = open_raw_log(source_df.sparkSession, lake_dir, spec)
    log.append(
        snapshot_to_changes(source_df, spec, taken_at, lsn),
        f"snapshot-{lsn}",
        single_day=True,
    )
    return log


def snapshot_initial_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    taken_at: datetime = DUMP_TAKEN_AT,
    dump_lsn: int = DUMP_LSN,
    spec: TableSpec = ORDERS,
) -> DataFrame:
    """Bootstrap CDC for a table (orders by default) from its dump. The load is idempotent."""
    dump = dataset.read_dump(spark, data_dir, spec)
    log = load_snapshot(
        dump, spec, resolve_output_folder(spark, target), taken_at, dump_lsn
    )
    return log.read().drop(log.day_column)


def unwrap_change_envelopes(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    specs: Sequence[TableSpec] = CAPTURED_TABLES,
) -> DataFrame:
    """Flatten the captured tables' CDC envelopes and report the outcome for each.

    Changes and tombstones are written to the messages table in `target/unwrapped`, ready for
    ingestion. Invalid envelopes are saved unchanged in a separate table there. A rerun replaces
    each table only after its new version is fully written, and refuses to overwrite a table
    created by another writer.
    """
    envelopes = filter_captured_tables(
        dataset.read_payloads(spark, data_dir, dataset.ENVELOPES), specs
    )
    is_invalid = F.col("kind") == INVALID
    flattened = with_flat_value(parse_envelopes(envelopes))
    unwrapped = materialize(
        flattened.withColumn("msg_value", F.when(is_invalid, F.col("msg_value"))),
        "unwrapped",
    )

    output_dir = f"{resolve_output_folder(spark, target)}/unwrapped"
    messages = to_flat_messages(unwrapped)

    def write_table(name: str, df: DataFrame) -> None:
        table = SavedTable(spark, dataset.table_path(output_dir, name))
        table.replace(df.select(*dataset.MESSAGE_COLUMNS))

    outputs = {
        dataset.MESSAGES: messages,
        "invalid_envelopes": unwrapped.filter(is_invalid),
    }
    run_concurrently(
        spark, (partial(write_table, *output) for output in outputs.items())
    )
    return unwrapped.drop("msg_key", "msg_value", "msg_ts", "tx_id")


def source_transactions(
    spark: SparkSession, data_dir: str, specs: Sequence[TableSpec] = CAPTURED_TABLES
) -> DataFrame:
    """Reconstruct source transactions from their change events across topics.

    `spread_ms` is the time between the arrival of the first and last events, during which a reader
    of the raw tables could have seen a partial transaction. Replayed events are deduplicated,
    keeping the earliest arrival.
    """
    envelopes = filter_captured_tables(
        dataset.read_payloads(spark, data_dir, dataset.ENVELOPES), specs
    )
    op = F.col("op")
    return (
        parse_envelopes(envelopes)
        .dropna(subset=["tx_id", "source_lsn"])
        .groupBy("tx_id", "topic", "source_lsn", "op", "id")
        .agg(F.min("msg_ts").alias("arrival"))
        .groupBy("tx_id")
        .agg(
            F.count("*").alias("changes"),
            F.count_if(op == INSERT).alias("inserts"),
            F.count_if(op == UPDATE).alias("updates"),
            F.count_if(op == DELETE).alias("deletes"),
            F.sort_array(F.collect_set(F.substring_index("topic", ".", -1))).alias(
                "table_names"
            ),
            F.min("source_lsn").alias("first_lsn"),
            F.max("source_lsn").alias("last_lsn"),
            millis_between(F.min("arrival"), F.max("arrival")).alias("spread_ms"),
        )
    )
