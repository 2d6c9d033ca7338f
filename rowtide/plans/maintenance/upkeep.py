"""Compaction, retention and PII erasure for the append-only logs.

`expire_changes` and `erase_deleted_pii` modify a `DatePartitionedLog` in place and rewrite only
the affected partitions; stop ingestion into that log while they run. The jobs apply them to a copy
in their target and never write to their input. Each run first syncs that copy with any new input.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.defaults import CURRENT_MONTH
from rowtide.functions.times import timestamp_literal
from rowtide.operators.frames import union_all
from rowtide.operators.skew import find_hot_keys, lookup_join
from rowtide.operators.versions import last_changes, get_latest_raw_changes
from rowtide.runtime import run_concurrently, materialize, resolve_output_folder
from rowtide.shop import CAPTURED_TABLES, CUSTOMERS, ORDERS
from rowtide.sources.dataset import read_change_metadata
from rowtide.sources.day_log import (
    DatePartitionedLog,
    sync_raw_log_mirror,
    prepare_copy,
)
from rowtide.specs import TableSpec

PII_COLUMNS = ("name", "email", "city")


def deduplicate_changes(log: DataFrame) -> DataFrame:
    """Deduplicate replayed changes, keeping the latest `_event_ts` as it is the tiebreaker."""
    dedup_keys = [name for name in log.columns if name != "_event_ts"]
    return (
        log.groupBy(*dedup_keys)
        .agg(F.max("_event_ts").alias("_event_ts"))
        .select(*log.columns)
    )


def expire_changes(log: DatePartitionedLog, spec: TableSpec, horizon: datetime) -> None:
    """Expire changes committed before `horizon`, keeping the latest per key, including deletes.

    Any state from the horizon onward can still be rebuilt, and late-arriving changes cannot
    restore a deleted row.
    """
    log.finish_rewrite()
    day = F.col(log.day_column)
    is_old = F.col("_source_ts") < timestamp_literal(horizon)
    changes = log.read().filter(day <= timestamp_literal(horizon).cast("date"))
    old_changes = changes.filter(is_old)
    retained = get_latest_raw_changes(old_changes, spec)

    deltas = union_all(
        [
            old_changes.withColumn("_lost", F.lit(1)),
            retained.withColumn("_lost", F.lit(-1)),
        ]
    )
    expired_counts = deltas.groupBy(day).agg(F.sum("_lost").alias("_lost"))
    days = log.days_of(expired_counts.filter(F.col("_lost") > 0))
    log.rewrite_days(
        days, union_all([retained, changes.filter(~is_old)]).filter(day.isin(days))
    )


def erase_deleted_pii(
    log: DatePartitionedLog, spec: TableSpec, columns: Sequence[str]
) -> None:
    """Set `columns` to null across the full history of keys whose latest change is a delete."""
    log.finish_rewrite()
    changes = log.read()
    deleted_keys = last_changes(changes, spec, columns=[]).filter("is_deleted")
    deleted_keys = materialize(
        deleted_keys.select(*spec.keys, "is_deleted"), "closed-keys"
    )
    hot_keys = find_hot_keys(changes, spec.keys)

    pii_rows = lookup_join(
        changes.dropna("all", subset=list(columns)),
        deleted_keys,
        spec.keys,
        "semi",
        hot_keys,
    )
    days = log.days_of(pii_rows)
    affected = changes.filter(F.col(log.day_column).isin(days))
    redacted = {
        name: F.when(F.col("is_deleted").isNull(), F.col(name)) for name in columns
    }
    log.rewrite_days(
        days,
        lookup_join(affected, deleted_keys, spec.keys, "left", hot_keys).withColumns(
            redacted
        ),
    )


def compact_raw_logs(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate the raw logs, compact each date partition and report row counts per day.

    The input is never modified, so an interrupted run loses no data and a rerun simply overwrites
    the output partitions.
    """
    output_dir = resolve_output_folder(spark, target)

    def compact(spec: TableSpec) -> DataFrame:
        changes, target_log = prepare_copy(spark, data_dir, output_dir, spec)
        target_log.overwrite_days(deduplicate_changes(changes))
        return target_log.read().select(
            F.lit(spec.raw_name).alias("raw_table"),
            F.col(target_log.day_column).alias("day"),
            F.lit(True).alias("is_kept"),
            "_event_ts",
        )

    after_dfs = run_concurrently(
        spark, (partial(compact, spec) for spec in CAPTURED_TABLES)
    )
    before_df = read_change_metadata(spark, data_dir, CAPTURED_TABLES).select(
        "raw_table", F.col("_source_ts").cast("date").alias("day")
    )
    return (
        union_all([before_df, *after_dfs])
        .groupBy("raw_table", "day")
        .agg(
            F.count_if(F.col("is_kept").isNull()).alias("rows_before"),
            F.count("is_kept").alias("rows_after"),
            F.min("_event_ts").alias("first_event_ts"),
        )
    )


def expire_raw_history(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    horizon: datetime = CURRENT_MONTH,
) -> DataFrame:
    """Apply a retention horizon to a copy of the order log and return the retained rows."""
    log = sync_raw_log_mirror(
        spark, data_dir, resolve_output_folder(spark, target), ORDERS
    )
    expire_changes(log, ORDERS, horizon)
    return log.read().drop(log.day_column)


def erase_closed_accounts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Erase deleted customers' PII from a copy of the customer log and return that copy."""
    log = sync_raw_log_mirror(
        spark, data_dir, resolve_output_folder(spark, target), CUSTOMERS
    )
    erase_deleted_pii(log, CUSTOMERS, PII_COLUMNS)
    return log.read().drop(log.day_column)
