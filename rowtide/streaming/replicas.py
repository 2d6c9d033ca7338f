"""Streaming jobs with row-level state: table replicas, price history and deduplication."""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.folds import MAX
from rowtide.operators import decode
from rowtide.operators.frames import union_all
from rowtide.operators.running import Replica, RunningAggregate
from rowtide.operators.timeline import Timeline, build_validity_intervals
from rowtide.operators.versions import build_change_struct, filter_valid_changes
from rowtide.runtime import cached, run_concurrently, resolve_output_folder
from rowtide.shop import CAPTURED_TABLES, PRODUCTS, reorder_columns
from rowtide.sources.broker import StreamOptions, read_message_stream
from rowtide.sources.dataset import read_raw
from rowtide.sources.day_log import open_dead_letter_log
from rowtide.sources.keyed_table import KeyedTable
from rowtide.specs import TableSpec
from rowtide.streaming.runner import (
    SEED,
    append_to_files,
    checkpoint_path,
    consume_changes,
    for_each_batch,
)


def stream_replica_upsert(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    options: StreamOptions = StreamOptions(),
    specs: Sequence[TableSpec] = CAPTURED_TABLES,
) -> DataFrame:
    """Seed a replica of each source table from its raw log, then upsert each micro-batch."""
    folder = f"{resolve_output_folder(spark, target)}/replicas"
    replicas = {spec: Replica(spark, f"{folder}/{spec.name}", spec) for spec in specs}
    dead_letter_log = open_dead_letter_log(spark, folder)

    def seed_replica(spec: TableSpec) -> None:
        if not replicas[spec].table.exists():
            replicas[spec].merge(read_raw(spark, data_dir, spec), SEED)

    def merge_batch(classified_df: DataFrame, commit_id: str) -> None:
        with cached(classified_df):
            writes = [
                partial(replica.merge, decode.raw_rows(classified_df, spec), commit_id)
                for spec, replica in replicas.items()
            ]
            rejected_df = decode.dead_letters(classified_df)
            if rejected_df.count():
                writes.append(partial(dead_letter_log.append, rejected_df, commit_id))
            run_concurrently(spark, writes)

    run_concurrently(spark, (partial(seed_replica, spec) for spec in specs))
    messages = decode.classify_messages(
        read_message_stream(spark, data_dir, options), specs
    )
    for_each_batch(messages, merge_batch, checkpoint_path(folder, "replicas"), options)
    replica_rows = union_all(
        replica.rows().select(
            F.lit(spec.name).alias("table_name"), *spec.columns, "_source_lsn"
        )
        for spec, replica in replicas.items()
    )
    return reorder_columns(replica_rows, "table_name")


class PriceHistory:
    """SCD Type 2 history of each product's list price, with validity intervals bounded by LSN.

    A late change can split or merge intervals in ways that depend on changes that were no-ops at
    the time, so those are stored too. Each product is recomputed only from its earliest new change
    onward, which avoids re-sorting the long history of a hot key in every batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        keys = ["id", "_source_lsn"]
        self._changes = RunningAggregate(
            spark, f"{folder}/changes", keys, {"change": MAX}
        )
        self.intervals = KeyedTable(spark, f"{folder}/intervals", ["id", "from_lsn"])

    def apply(self, changes: DataFrame, commit_id: str) -> None:
        """Apply raw product changes. Retry a failed call with the same `commit_id`."""
        valid_changes = filter_valid_changes(changes, PRODUCTS).filter(
            F.col("_source_lsn").isNotNull()
        )
        valid_changes = valid_changes.withColumn(
            "change", build_change_struct(PRODUCTS, ["_source_ts"])
        )
        new_changes = self._changes.advance(valid_changes, commit_id)
        if not self.intervals.exists():
            self.intervals.replace(
                _build_price_intervals(_select_prices(self._changes.table.read()))
            )
            return

        start_lsn = F.col("since")
        affected_products = new_changes.groupBy("id").agg(
            F.min("_source_lsn").alias("since")
        )
        needs_rebuild = F.col("to_lsn").isNull() | (F.col("to_lsn") >= start_lsn)
        stale_intervals = self.intervals.lookup(affected_products).filter(needs_rebuild)
        # The interval in effect just before `start_lsn` summarizes all earlier changes.
        initial_prices = stale_intervals.filter(F.col("from_lsn") < start_lsn).select(
            "id",
            F.col("from_lsn").alias("_source_lsn"),
            F.col("valid_from").alias("_source_ts"),
            F.lit(False).alias("is_deleted"),
            "price_cents",
        )
        later_prices = _select_prices(
            self._changes.table.lookup(affected_products).filter(
                F.col("_source_lsn") >= start_lsn
            )
        )
        with cached(union_all([initial_prices, later_prices])) as prices:
            self.intervals.exchange(stale_intervals, _build_price_intervals(prices))


def _select_prices(saved_changes: DataFrame) -> DataFrame:
    return saved_changes.select(
        "id",
        "_source_lsn",
        "change._source_ts",
        "change.is_deleted",
        "change.price_cents",
    )


def _build_price_intervals(prices: DataFrame) -> DataFrame:
    timeline = Timeline(prices, ["id"], ["_source_lsn"])
    return build_validity_intervals(prices, timeline, ["price_cents"]).select(
        "id",
        F.col("_source_lsn").alias("from_lsn"),
        F.col("ended_by._source_lsn").alias("to_lsn"),
        "price_cents",
        F.col("_source_ts").alias("valid_from"),
    )


def stream_price_history(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Seed product price history from the raw log, then apply streamed changes, even late ones."""
    folder = f"{resolve_output_folder(spark, target)}/price_history"
    history = PriceHistory(spark, folder)
    if not history.intervals.exists():
        history.apply(read_raw(spark, data_dir, PRODUCTS), SEED)
    consume_changes(spark, data_dir, [PRODUCTS], history.apply, folder, options)
    return history.intervals.read()


def drop_replays(changes: DataFrame) -> DataFrame:
    """Deduplicate changes by table, ID, LSN and operation, without a watermark.

    A change missing any of these cannot be identified and is always kept. Streaming deduplication
    has no map-side combine, so each Arrow batch is first deduplicated statelessly to keep heavily
    replayed keys from overloading one task. State grows by one key per change, so use the RocksDB
    state store.
    """
    dedup_keys = ["table_name", "id", "_source_lsn", "_op", "_only_itself"]
    has_complete_key = (
        F.isnotnull("id") & F.isnotnull("_source_lsn") & F.isnotnull("_op")
    )
    fallback_key = F.concat_ws("/", "msg_partition", "msg_offset")
    keyed_df = changes.withColumn(
        "_only_itself", F.when(~has_complete_key, fallback_key)
    )

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(dedup_keys)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_rows = indexed_keys.group_by(dedup_keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_rows["row_min"].combine_chunks())

    return (
        keyed_df.mapInArrow(deduplicate_batches, keyed_df.schema)
        .dropDuplicates(dedup_keys)
        .select(*changes.columns)
    )


def stream_drop_replays(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Deduplicate at-least-once messages and write each change exactly once, with its payload."""
    folder = resolve_output_folder(spark, target)
    messages = decode.filter_captured_tables(
        read_message_stream(spark, data_dir, options), CAPTURED_TABLES
    )
    metadata_cols = [
        decode.table_name_for_topic(CAPTURED_TABLES).alias("table_name"),
        "msg_partition",
        "msg_offset",
    ]
    changes = decode.to_multi_table_rows(
        decode.classify_messages(messages, CAPTURED_TABLES),
        CAPTURED_TABLES,
        *metadata_cols,
    )
    checkpoint = checkpoint_path(folder, "unique_changes")
    output_df = append_to_files(
        drop_replays(changes), f"{folder}/unique_changes", checkpoint, options
    )
    return output_df.select(
        "table_name", "id", "_source_lsn", "_op", "msg_partition", "msg_offset"
    )
