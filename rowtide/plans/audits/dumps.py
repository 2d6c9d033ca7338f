"""Reconcile change logs against full source dumps to detect and repair lost or corrupt changes."""

import uuid
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.defaults import DUMP_LSN, DUMP_TAKEN_AT
from rowtide.functions.times import timestamp_literal
from rowtide.operators.frames import union_all
from rowtide.operators.versions import current_rows, snapshot_to_changes
from rowtide.runtime import run_concurrently, materialize, resolve_output_folder
from rowtide.shop import CAPTURED_TABLES, ORDERS
from rowtide.sources.dataset import read_dump, read_raw
from rowtide.sources.day_log import DatePartitionedLog, copy_of_raw_log
from rowtide.sources.saved_table import publish
from rowtide.specs import DELETE, SNAPSHOT, TableSpec

MISSING_IN_LOG = "missing_in_log"
MISSING_IN_DUMP = "missing_in_dump"
DIFFERENT = "different"


def replay_to_lsn(log: DataFrame, spec: TableSpec, lsn: int) -> DataFrame:
    """Reconstruct the source table from the log as of `lsn`."""
    return current_rows(log.filter(F.col("_source_lsn") <= lsn), spec).select(
        *spec.columns
    )


def find_mismatches(replica: DataFrame, dump: DataFrame, spec: TableSpec) -> DataFrame:
    """Return mismatched keys with `finding`, `differing_columns`, and the `dump` and `log` rows."""
    log_row, dump_row = F.col("log"), F.col("dump")
    finding = F.when(log_row.isNull(), MISSING_IN_LOG).when(
        dump_row.isNull(), MISSING_IN_DUMP
    )
    differing_cols = (
        F.when(finding.isNull() & ~log_row[name].eqNullSafe(dump_row[name]), name)
        for name in spec.value_columns
    )
    return (
        _packed(dump, spec, "dump")
        .join(_packed(replica, spec, "log"), list(spec.keys), "full")
        .filter(~dump_row.eqNullSafe(log_row))
        .withColumn("finding", finding.otherwise(DIFFERENT))
        .withColumn("differing_columns", F.array_compact(F.array(*differing_cols)))
    )


def append_corrections(
    log: DatePartitionedLog,
    spec: TableSpec,
    mismatches: DataFrame,
    taken_at: datetime,
    lsn: int,
) -> None:
    """Append the dump's row, or a delete, for each mismatch, unless it is already in the log.

    Corrections are written at the dump's LSN, so they cannot override a later change.
    """
    needs_delete = F.col("finding") == MISSING_IN_DUMP
    row_images = mismatches.select(*spec.keys, "dump.*", "finding")
    corrections = union_all(
        snapshot_to_changes(
            row_images.filter(needs_delete == (op == DELETE)), spec, taken_at, lsn, op
        )
        for op in (SNAPSHOT, DELETE)
    )
    partition_filter = F.col(log.day_column) == timestamp_literal(taken_at).cast("date")
    existing_changes = log.read().filter(
        partition_filter & (F.col("_source_lsn") == lsn)
    )
    new_corrections = corrections.subtract(
        existing_changes.select(*corrections.columns)
    )
    log.append(new_corrections, f"repair-{lsn}-{uuid.uuid4().hex}", single_day=True)


def compute_range_checksums(df: DataFrame, spec: TableSpec, width: int) -> DataFrame:
    """Compute the row count and checksum for each `range_no` of `width` consecutive ids.

    The checksum combines two sums of full-row hashes, so it is order-independent, is partially
    aggregated before the shuffle, and changes when values are swapped between rows or columns.
    """
    if width < 1:
        raise ValueError("width must be at least 1")
    key = F.col(spec.keys[0])
    range_no = F.call_function("div", key, F.lit(width)) - (key % width < 0).cast(
        "bigint"
    )
    row_json = F.to_json(
        F.array(*(F.col(name).cast("string") for name in spec.columns))
    )
    hashes = (F.xxhash64(F.lit(seed), "spelt").cast("decimal(28,0)") for seed in (1, 2))
    checksum = F.md5(F.concat_ws(",", *map(F.sum, hashes)))
    return (
        df.select(range_no.alias("range_no"), row_json.alias("spelt"))
        .groupBy("range_no")
        .agg(F.count("*").alias("rows"), checksum.alias("checksum"))
    )


def _packed(df: DataFrame, spec: TableSpec, name: str) -> DataFrame:
    return df.select(*spec.keys, F.struct(*spec.value_columns).alias(name))


def snapshot_reconciliation(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    dump_lsn: int = DUMP_LSN,
) -> DataFrame:
    """Publish the mismatches between a dump and the order log replayed to the dump's LSN.

    Each mismatch indicates a change that was lost or corrupted in transit.
    """
    replica = replay_to_lsn(read_raw(spark, data_dir, ORDERS), ORDERS, dump_lsn)
    mismatches = find_mismatches(
        replica, read_dump(spark, data_dir, ORDERS), ORDERS
    ).select(
        *("id", "finding", "differing_columns"),
        F.col("dump.total_cents").alias("dump_cents"),
        F.col("log.total_cents").alias("log_cents"),
    )
    return publish(mismatches, target, "snapshot_reconciliation")


def replica_range_checksums(
    spark: SparkSession,
    data_dir: str,
    specs: Sequence[TableSpec] = CAPTURED_TABLES,
    dump_lsn: int = DUMP_LSN,
    width: int = 50,
) -> DataFrame:
    """Compare each dump with its replica by id range checksum, avoiding a row-level join."""

    def compare_checksums(spec: TableSpec) -> DataFrame:
        sides = {
            "dump": read_dump(spark, data_dir, spec),
            "replica": replay_to_lsn(read_raw(spark, data_dir, spec), spec, dump_lsn),
        }
        dump, replica = (
            compute_range_checksums(df, spec, width).toDF(
                "range_no", f"{side}_rows", f"{side}_checksum"
            )
            for side, df in sides.items()
        )
        return dump.join(replica, "range_no", "full").withColumn(
            "table_name", F.lit(spec.name)
        )

    same_count = F.col("dump_rows") == F.col("replica_rows")
    same_checksum = F.col("dump_checksum").eqNullSafe(F.col("replica_checksum"))
    return (
        union_all(map(compare_checksums, specs))
        .fillna(0, ["dump_rows", "replica_rows"])
        .select(
            *("table_name", "range_no", "dump_rows", "replica_rows"),
            *("dump_checksum", "replica_checksum"),
            (same_count & same_checksum).alias("matches"),
        )
    )


def repair_logs_from_dumps(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    specs: Sequence[TableSpec] = CAPTURED_TABLES,
    taken_at: datetime = DUMP_TAKEN_AT,
    dump_lsn: int = DUMP_LSN,
) -> DataFrame:
    """Append corrections for dump mismatches to a copy of each log, and publish an audit table.

    Existing rows are not modified. `effect` is the correction's effect on the key's current row,
    which is "none" if a later change has already superseded it.
    """
    output_dir = resolve_output_folder(spark, target)
    before, after = F.col("before"), F.col("after")
    effect = (
        F.when(before.eqNullSafe(after), "none")
        .when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )

    def repair_log(spec: TableSpec) -> DataFrame:
        raw_log = read_raw(spark, data_dir, spec)
        dump = read_dump(spark, data_dir, spec)
        mismatches = materialize(
            find_mismatches(replay_to_lsn(raw_log, spec, dump_lsn), dump, spec),
            "findings",
        )
        log = copy_of_raw_log(spark, data_dir, output_dir, spec)
        append_corrections(log, spec, mismatches, taken_at, dump_lsn)
        for name, changes in {"before": raw_log, "after": log.read()}.items():
            state = _packed(current_rows(changes, spec), spec, name)
            mismatches = mismatches.join(state, list(spec.keys), "left")
        return mismatches.select(
            F.lit(spec.name).alias("table_name"),
            *(*spec.keys, "finding", "differing_columns"),
            F.when(F.col("finding") == MISSING_IN_DUMP, DELETE)
            .otherwise(SNAPSHOT)
            .alias("_op"),
            effect.alias("effect"),
        )

    repairs = run_concurrently(spark, (partial(repair_log, spec) for spec in specs))
    return publish(union_all(repairs), output_dir, "log_repairs")
