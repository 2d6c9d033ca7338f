"""Deduplicate and resolve row versions in a change log.

Versions are ranked by log position (LSN), not by timestamp or arrival order. Ties go to a delete,
then to the later event time, then to the other columns in table order, with nulls lowest. The
result is therefore deterministic regardless of input order, partitioning or duplicates.

Versions are resolved by taking the maximum of a struct whose fields are in that order. Spark
partially aggregates it, so each task shuffles one row per key however many versions it has.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.times import timestamp_literal
from rowtide.specs import DELETE, SNAPSHOT, TableSpec

# Delete handling modes: keep a deleted row's last image, or remove the row.
IGNORE_DELETES = "ignore"
APPLY_DELETES = "apply"


def get_latest_rows(
    log: DataFrame, keys: Sequence[str], sequence_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `sequence_cols`, then by the other columns. Keeps null keys."""
    value_cols = [name for name in log.columns if name not in keys]
    sort_key = F.struct(
        *sequence_cols, *(name for name in value_cols if name not in sequence_cols)
    )
    return _max_struct_per_key(log, keys, sort_key).select(*keys, *value_cols)


def _max_struct_per_key(
    log: DataFrame, keys: Sequence[str], sort_key: Column
) -> DataFrame:
    return (
        log.select(*keys, sort_key.alias("_ranked"))
        .groupBy(*keys)
        .agg(F.max("_ranked").alias("_ranked"))
        .select(*keys, "_ranked.*")
    )


def build_change_struct(
    spec: TableSpec, columns: Sequence[str] | None = None
) -> Column:
    """Build a struct that represents a change and sorts in change order.

    It holds `_source_lsn`, `is_deleted`, `_event_ts` and at least `columns` (by default the source
    columns). Later columns cannot affect the requested values, so they are pruned.
    """
    tie_breakers = [*spec.value_columns, "_op", "_source_ts", "_deleted"]
    requested_cols = spec.value_columns if columns is None else columns
    prefix_length = max(
        (tie_breakers.index(name) + 1 for name in requested_cols), default=0
    )
    is_deleted = (F.col("_op") == DELETE).alias("is_deleted")
    return F.struct(
        "_source_lsn", is_deleted, "_event_ts", *tie_breakers[:prefix_length]
    )


def filter_valid_changes(log: DataFrame, spec: TableSpec) -> DataFrame:
    """Keep changes whose key columns and operation are non-null."""
    for name in (*spec.keys, "_op"):
        log = log.filter(F.col(name).isNotNull())
    return log


def filter_row_images(log: DataFrame) -> DataFrame:
    """Keep changes with a full row image: those with an operation other than delete."""
    return log.filter(F.col("_op") != DELETE)


def last_changes(
    log: DataFrame, spec: TableSpec, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest change per key, with deletes flagged by `is_deleted`."""
    return _max_struct_per_key(
        filter_valid_changes(log, spec), spec.keys, build_change_struct(spec, columns)
    )


def get_latest_raw_changes(log: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the latest change per key in the log's schema, including undeclared columns."""
    changes = filter_valid_changes(log, spec).withColumn(
        "is_deleted", F.col("_op") == DELETE
    )
    sequence_cols = ["_source_lsn", "is_deleted", "_event_ts"]
    return get_latest_rows(changes, spec.keys, sequence_cols).select(*log.columns)


def current_rows(
    log: DataFrame, spec: TableSpec, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the table's current state: the latest change per key, excluding deleted keys."""
    return (
        last_changes(log, spec, columns).filter(~F.col("is_deleted")).drop("is_deleted")
    )


def cleaned_rows(
    log: DataFrame, spec: TableSpec, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest row image per key, ignoring deletes. Null keys form one row."""
    return _max_struct_per_key(
        filter_row_images(log), spec.keys, build_change_struct(spec, columns)
    ).drop("is_deleted")


def resolve_latest_state(
    log: DataFrame, spec: TableSpec, deletes: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return `cleaned_rows` if `deletes` is "ignore", or `current_rows` if it is "apply"."""
    resolvers = {IGNORE_DELETES: cleaned_rows, APPLY_DELETES: current_rows}
    if deletes not in resolvers:
        raise ValueError(f"deletes must be one of {list(resolvers)}, not {deletes!r}")
    return resolvers[deletes](log, spec, columns)


def resolve_conditional_states(
    log: DataFrame,
    spec: TableSpec,
    conditions: Mapping[str, Column],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Resolve one table state per condition, in a single pass and shuffle.

    For each key and condition, a struct column holds the current row among the matching changes.
    It is null if no change matches or the latest match is a delete.
    """
    change = F.col("_change")
    matching_changes = filter_valid_changes(log, spec).filter(
        reduce(or_, conditions.values())
    )
    latest_changes = (
        matching_changes.withColumn("_change", build_change_struct(spec, columns))
        .groupBy(*spec.keys)
        .agg(
            *(
                F.max(F.when(condition, change)).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    return latest_changes.withColumns(
        {name: F.when(~F.col(name)["is_deleted"], F.col(name)) for name in conditions}
    )


def snapshot_to_changes(
    table: DataFrame, spec: TableSpec, taken_at: datetime, lsn: int, op: str = SNAPSHOT
) -> DataFrame:
    """Convert source table rows to raw change records with operation `op` at `lsn`."""
    return table.select(
        *(F.col(name).cast(data_type) for name, data_type in spec.columns.items()),
        F.lit(op).alias("_op"),
        timestamp_literal(taken_at).alias("_event_ts"),
        timestamp_literal(taken_at).alias("_source_ts"),
        F.lit(lsn).cast("bigint").alias("_source_lsn"),
        F.lit(op == DELETE).alias("_deleted"),
    )


def deduplicate_history(log: DataFrame, spec: TableSpec) -> DataFrame:
    """Drop replayed changes, keeping one change per key and LSN along with its `_source_ts`."""
    changes_with_lsn = filter_valid_changes(log, spec).filter(
        F.col("_source_lsn").isNotNull()
    )
    sort_key = build_change_struct(spec, ["_source_ts"]).dropFields("_source_lsn")
    return _max_struct_per_key(changes_with_lsn, [*spec.keys, "_source_lsn"], sort_key)


def filter_new_changes(log: DataFrame, table: DataFrame) -> DataFrame:
    """Keep changes above the LSN high-water mark of `table`, or above 0 if it has none."""
    high_water_mark = table.agg(F.coalesce(F.max("_source_lsn"), F.lit(0))).scalar()
    return log.filter(F.col("_source_lsn") > high_water_mark)


def filter_by_arrival_time(
    log: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Keep changes that arrived in [`start`, `end`); None is unbounded.

    Arrival time is `_event_ts`, falling back to the commit time `_source_ts`. The predicate is
    written per column rather than with `coalesce`, so it can be pushed down to skip Parquet row groups.
    """
    event_ts = F.col("_event_ts")
    commit_ts = F.col("_source_ts")
    if start is not None:
        log = log.filter(
            (event_ts >= timestamp_literal(start))
            | (event_ts.isNull() & (commit_ts >= timestamp_literal(start)))
        )
    if end is not None:
        log = log.filter(
            (event_ts < timestamp_literal(end))
            | (event_ts.isNull() & (commit_ts < timestamp_literal(end)))
        )
    return log
