"""Bootstrap CDC for a database: load a snapshot, backfill from the log, then start streaming."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.defaults import DUMP_LSN, DUMP_TAKEN_AT
from rowtide.operators import decode
from rowtide.operators.frames import union_all
from rowtide.operators.running import Replica
from rowtide.plans.landing.capture import load_snapshot
from rowtide.plans.landing.lake import Lake
from rowtide.runtime import cached, run_concurrently, resolve_output_folder
from rowtide.shop import CAPTURED_TABLES, reorder_columns
from rowtide.sources.broker import StreamOptions, read_message_stream
from rowtide.sources.dataset import read_dump, read_raw
from rowtide.specs import TableSpec
from rowtide.streaming.runner import SEED, checkpoint_path, for_each_batch


def bootstrap(
    lake: Lake,
    dumps: Mapping[TableSpec, DataFrame],
    change_logs: Mapping[TableSpec, DataFrame],
    messages: DataFrame,
    taken_at: datetime,
    lsn: int,
    options: StreamOptions,
) -> dict[TableSpec, Replica]:
    """Populate the lake and one replica per table from `dumps` taken at `lsn` and later changes.

    The dumps already include every change up to `lsn`, so those changes are skipped no matter how
    late they arrive, as are changes without an LSN. Every write is idempotent by commit ID, so a
    run that fails in any phase can safely be restarted.
    """
    folder = f"{lake.folder}/replicas"
    replicas = {
        spec: Replica(lake.spark, f"{folder}/{spec.name}", spec) for spec in dumps
    }

    def backfill_table(spec: TableSpec) -> None:
        log = load_snapshot(dumps[spec], spec, lake.folder, taken_at, lsn)
        log.append(
            change_logs[spec].filter(F.col("_source_lsn") > lsn), f"catch-up-{lsn}"
        )
        if not replicas[spec].table.exists():
            replicas[spec].merge(log.read(), SEED)

    def process_batch(classified_df: DataFrame, commit_id: str) -> None:
        with cached(classified_df):
            lake.land(classified_df, commit_id)
            merge_tasks = (
                partial(replica.merge, decode.raw_rows(classified_df, spec), commit_id)
                for spec, replica in replicas.items()
            )
            run_concurrently(lake.spark, merge_tasks)

    run_concurrently(lake.spark, (partial(backfill_table, spec) for spec in dumps))
    post_snapshot_df = decode.filter_after_lsn(
        decode.classify_messages(messages, lake.specs), lsn
    )
    for_each_batch(
        post_snapshot_df,
        process_batch,
        checkpoint_path(lake.folder, "bootstrap"),
        options,
    )
    return replicas


def bootstrap_all_tables(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    options: StreamOptions = StreamOptions(),
    specs: Sequence[TableSpec] = CAPTURED_TABLES,
    taken_at: datetime = DUMP_TAKEN_AT,
    dump_lsn: int = DUMP_LSN,
) -> DataFrame:
    """Bootstrap every table from its dump, change log and stream, and return the current rows.

    `origin` indicates whether a row comes from the dump or a later change. `raw_rows` is the number
    of raw records for its key.
    """
    lake = Lake(spark, resolve_output_folder(spark, target), specs)
    dumps = {spec: read_dump(spark, data_dir, spec) for spec in specs}
    change_logs = {spec: read_raw(spark, data_dir, spec) for spec in specs}
    messages = read_message_stream(spark, data_dir, options)
    replicas = bootstrap(
        lake, dumps, change_logs, messages, taken_at, dump_lsn, options
    )

    def read_with_lineage(spec: TableSpec) -> DataFrame:
        counts = (
            lake.logs[spec]
            .read()
            .groupBy(*spec.keys)
            .agg(F.count("*").alias("raw_rows"))
        )
        return (
            replicas[spec]
            .rows()
            .join(counts, list(spec.keys))
            .select(
                F.lit(spec.name).alias("table_name"),
                *spec.columns,
                "_source_lsn",
                F.when(F.col("_source_lsn") > dump_lsn, "log")
                .otherwise("dump")
                .alias("origin"),
                "raw_rows",
            )
        )

    return reorder_columns(union_all(map(read_with_lineage, specs)), "table_name")
