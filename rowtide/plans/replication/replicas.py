"""Source table replicas with deletes applied."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.defaults import DUMP_LSN, DUMP_TAKEN_AT, MONTH_STARTS
from rowtide.functions.structs import named_struct
from rowtide.functions.times import timestamp_literal
from rowtide.operators.running import Replica
from rowtide.operators.versions import (
    current_rows,
    get_latest_rows,
    snapshot_to_changes,
    resolve_conditional_states,
)
from rowtide.runtime import resolve_output_folder
from rowtide.shop import ORDER_FACT_COLUMNS, ORDERS
from rowtide.sources.dataset import read_dump, read_raw, read_table
from rowtide.specs import TableSpec

PREVIOUS_SYNC_LSN = 600_000_000_000_000


def current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of the source orders table."""
    orders = current_rows(read_raw(spark, data_dir, ORDERS), ORDERS)
    return orders.select(*ORDERS.columns, "_source_lsn")


def latest_state_any_log(
    spark: SparkSession,
    data_dir: str,
    table: str = "events",
    keys: Sequence[str] = ("user_id", "event_type"),
    sequence: Sequence[str] = ("ts", "event_id"),
) -> DataFrame:
    """Return the latest row per key, ordered by `sequence`, for any log without deletes."""
    return get_latest_rows(read_table(spark, data_dir, table), keys, sequence)


def orders_as_of(
    spark: SparkSession, data_dir: str, moments: Sequence[datetime] = MONTH_STARTS
) -> DataFrame:
    """Return point-in-time snapshots of orders at `moments`, including late-arriving changes."""
    moments = sorted(set(moments))
    committed_before = {
        f"at_{i}": F.col("_source_ts") < timestamp_literal(ts)
        for i, ts in enumerate(moments)
    }
    states = resolve_conditional_states(
        read_raw(spark, data_dir, ORDERS), ORDERS, committed_before
    )
    snapshots = (
        named_struct(as_of=timestamp_literal(ts), row=F.col(name))
        for name, ts in zip(committed_before, moments)
    )
    return (
        states.select("id", F.inline(F.array(*snapshots)))
        .filter(F.col("row").isNotNull())
        .select(
            "as_of",
            "id",
            *(f"row.{name}" for name in (*ORDERS.value_columns, "_source_lsn")),
        )
    )


def net_order_changes(
    spark: SparkSession,
    data_dir: str,
    from_lsn: int = PREVIOUS_SYNC_LSN,
    to_lsn: int = DUMP_LSN,
) -> DataFrame:
    """Return the net inserts, updates and deletes to orders between two LSNs.

    Orders that were created and deleted, or updated and reverted, within the range are excluded.
    """
    lsn = F.col("_source_lsn")
    states = resolve_conditional_states(
        read_raw(spark, data_dir, ORDERS),
        ORDERS,
        {"old": lsn <= from_lsn, "new": lsn <= to_lsn},
        ORDER_FACT_COLUMNS,
    )

    def select_tracked_fields(state: Column) -> Column:
        values = named_struct(**{name: state[name] for name in ORDER_FACT_COLUMNS})
        return F.when(state.isNotNull(), values)

    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return states.filter(
        ~select_tracked_fields(old).eqNullSafe(select_tracked_fields(new))
    ).select(
        "id",
        change_type.alias("change_type"),
        *(
            F.col(side)[name].alias(f"{side}_{name}")
            for name in ORDER_FACT_COLUMNS
            for side in ("old", "new")
        ),
    )


def resync_from_snapshot(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    taken_at: datetime = DUMP_TAKEN_AT,
    dump_lsn: int = DUMP_LSN,
    spec: TableSpec = ORDERS,
) -> DataFrame:
    """Rebuild a table's replica (orders by default) from a snapshot dump and subsequent changes.

    This recovers from gaps in the log before the dump. `origin` indicates whether each row came
    from the dump or the log.
    """
    replica = Replica(
        spark, f"{resolve_output_folder(spark, target)}/{spec.name}_replica", spec
    )
    replica.reset(
        snapshot_to_changes(read_dump(spark, data_dir, spec), spec, taken_at, dump_lsn)
    )
    is_after_dump = F.col("_source_lsn") > dump_lsn
    replica.merge(read_raw(spark, data_dir, spec).filter(is_after_dump))
    origin = F.when(is_after_dump, "log").otherwise("dump").alias("origin")
    return replica.rows().select(*spec.columns, "_source_lsn", origin)
