"""Order fulfilment analytics: stage durations and daily backlog."""

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.defaults import CAPTURE_START, LANDED_AS_OF
from rowtide.functions.money import sum_or_zero
from rowtide.functions.structs import named_struct
from rowtide.functions.times import millis_between
from rowtide.operators.ranking import compute_exact_stats
from rowtide.operators.running import to_signed_deltas
from rowtide.operators.versions import build_change_struct, filter_valid_changes
from rowtide.shop import DELIVERED, ORDERS, PENDING, STATUS_FLOW
from rowtide.sources.dataset import read_raw
from rowtide.specs import INSERT, UPDATE

STATUS_TRANSITIONS = (*pairwise(STATUS_FLOW), (PENDING, DELIVERED))


def order_stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and p90 duration of each status transition, by start week.

    An order enters a status at its first commit with that status. Snapshot rows are excluded
    because their timestamp is the time of the snapshot.
    """
    entry_times = (
        F.min(F.when(F.col("status") == status, F.col("_source_ts"))).alias(status)
        for status in STATUS_FLOW
    )
    transitions = (
        named_struct(
            from_status=F.lit(src),
            to_status=F.lit(dst),
            began=F.col(src),
            ended=F.col(dst),
        )
        for src, dst in STATUS_TRANSITIONS
    )
    start_ts, end_ts = F.col("began"), F.col("ended")
    durations = (
        read_raw(spark, data_dir, ORDERS)
        .filter(F.col("id").isNotNull() & F.col("_op").isin(INSERT, UPDATE))
        .groupBy("id")
        .agg(*entry_times)
        .select(F.inline(F.array(*transitions)))
        .filter(end_ts >= start_ts)
        .withColumns(
            {
                "week": F.trunc(start_ts.cast("date"), "week"),
                "ms": millis_between(start_ts, end_ts),
            }
        )
    )
    group_cols = ["week", "from_status", "to_status"]
    stats = compute_exact_stats(
        durations, group_cols, "ms", {"p50_ms": 50, "p90_ms": 90}
    )
    return stats.withColumnsRenamed({"count": "orders", "mean": "avg_ms"})


def daily_order_backlog(
    spark: SparkSession,
    data_dir: str,
    first_day: date = CAPTURE_START.date(),
    last_day: date = LANDED_AS_OF.date(),
) -> DataFrame:
    """Compute the count and value of current orders per status at the end of each day.

    Rather than exploding every order across all days, emit signed deltas for the old and new status
    on the days an order changed, then take a running total by date.
    """
    day = F.col("day")
    latest_daily_changes = (
        filter_valid_changes(read_raw(spark, data_dir, ORDERS), ORDERS)
        .select(
            "id",
            F.greatest(F.col("_source_ts").cast("date"), F.lit(first_day)).alias("day"),
            build_change_struct(ORDERS, ["status", "total_cents"]).alias("change"),
        )
        .filter(day <= last_day)
        .groupBy("id", "day")
        .agg(F.max("change").alias("change"))
    )
    # In both windows, each partition has at most one row per calendar day.
    order_window = Window.partitionBy("id").orderBy("day")
    status_window = Window.partitionBy("status").orderBy("day")
    transitions = latest_daily_changes.select(
        "day",
        F.max("change")
        .over(order_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("old"),
        F.max("change").over(order_window).alias("new"),
    )
    running_totals = (
        to_signed_deltas(transitions, "day")
        .filter(~F.col("is_deleted"))
        .groupBy("day", "status")
        .agg(
            F.sum("sign").alias("orders"),
            sum_or_zero(F.col("sign") * F.col("total_cents")).alias("total_cents"),
        )
        .withColumns(
            {
                name: F.sum(name).over(status_window)
                for name in ("orders", "total_cents")
            }
        )
        .withColumn(
            "until", F.coalesce(F.lead(day - 1).over(status_window), F.lit(last_day))
        )
    )
    exploded_days = F.explode(F.sequence(F.unix_date(day), F.unix_date("until")))
    return (
        running_totals.filter(F.col("orders") > 0)
        .withColumn("day", exploded_days)
        .select(
            F.date_from_unix_date(day).alias("day"), "status", "orders", "total_cents"
        )
    )
