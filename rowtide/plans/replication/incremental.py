"""Tables that are refreshed incrementally instead of being fully rebuilt.

A scheduler calls `refresh_cleaned_orders`, `Replica.merge` or `DailyRevenue.apply` with the changes
received since its last run. The jobs here backfill those tables from an existing log, split into
batches by arrival time.
"""

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.defaults import MONTH_STARTS
from rowtide.functions.money import sum_or_zero
from rowtide.operators.frames import union_all
from rowtide.operators.running import Replica
from rowtide.operators.versions import filter_by_arrival_time, filter_new_changes
from rowtide.plans.models import definitions
from rowtide.plans.replication.totals import DailyRevenue
from rowtide.runtime import materialize, resolve_output_folder
from rowtide.shop import ORDERS
from rowtide.sources.dataset import read_raw
from rowtide.sources.keyed_table import KeyedTable

LAST_REVENUE_REFRESH = datetime(2025, 4, 23)


def refresh_cleaned_orders(table: KeyedTable, log: DataFrame, run_no: int) -> None:
    """Upsert orders with changes above the table's LSN high-water mark.

    This is the cheapest refresh because the LSN filter skips old files. However, late-arriving
    changes below the high-water mark are never picked up; `Replica` does not have this limitation.
    """
    keyed_changes = log.filter(F.col("id").isNotNull())
    new_changes = (
        filter_new_changes(keyed_changes, table.read())
        if table.exists()
        else keyed_changes
    )
    cleaned = definitions.orders(new_changes).drop(definitions.CENTS)
    table.upsert(cleaned.withColumn("run_no", F.lit(run_no)))


def incremental_cleaned_orders(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_times: Sequence[datetime] = MONTH_STARTS,
) -> DataFrame:
    """Refresh cleaned orders by high-water mark at each of `run_times`, then with no time cutoff."""
    table = KeyedTable(
        spark, f"{resolve_output_folder(spark, target)}/incremental_orders", ORDERS.keys
    )
    log = read_raw(spark, data_dir, ORDERS)
    for run_no, run_time in enumerate([*run_times, None], start=1):
        refresh_cleaned_orders(
            table, filter_by_arrival_time(log, None, run_time), run_no
        )
    return table.read()


def upsert_order_state(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_boundaries: Sequence[datetime] = MONTH_STARTS,
    replay_batch_numbers: Sequence[int] = (2,),
) -> DataFrame:
    """Merge the order log in batches into a state table that always matches a full rebuild.

    `batch_boundaries` splits the log by arrival time. The batches in `replay_batch_numbers`
    (1-based) are merged again at the end, as when reprocessing a possibly incomplete batch.
    """
    replica = Replica(
        spark, f"{resolve_output_folder(spark, target)}/order_state", ORDERS
    )
    log = read_raw(spark, data_dir, ORDERS)
    batches = [
        filter_by_arrival_time(log, start, end)
        for start, end in pairwise([None, *batch_boundaries, None])
    ]
    replay_batches = [
        batch
        for number, batch in enumerate(batches, start=1)
        if number in replay_batch_numbers
    ]
    for batch in batches + replay_batches:
        replica.merge(batch)
    values = (
        F.when(~F.col("is_deleted"), F.col(name)).alias(name)
        for name in ORDERS.value_columns
    )
    return replica.last_changes().select("id", *values, "_source_lsn", "is_deleted")


def incremental_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    refreshed_at: datetime = LAST_REVENUE_REFRESH,
) -> DataFrame:
    """Apply changes since the last refresh to the daily revenue table and flag restated dates.

    If the table does not exist yet, it is first built from the changes before `refreshed_at`.
    """
    revenue = DailyRevenue(
        spark, f"{resolve_output_folder(spark, target)}/revenue_by_date", ["date"]
    )
    log = read_raw(spark, data_dir, ORDERS)
    if not revenue.exists():
        revenue.apply(filter_by_arrival_time(log, None, refreshed_at))
    previous_revenue = materialize(revenue.read(), "revenue-before")
    revenue.apply(filter_by_arrival_time(log, refreshed_at, None))

    snapshots = [
        previous_revenue.toDF("date", "old_orders", "old_cents"),
        revenue.read().toDF("date", "new_orders", "new_cents"),
    ]
    metric_columns = ["old_orders", "old_cents", "new_orders", "new_cents"]
    old_orders, old_cents, new_orders, new_cents = map(F.col, metric_columns)
    return (
        union_all(snapshots)
        .groupBy("date")
        .agg(*(sum_or_zero(name).alias(name) for name in metric_columns))
        .withColumn("restated", (old_orders != new_orders) | (old_cents != new_cents))
    )
