"""Streaming checks on new orders: item completeness and stalled-order detection.

A watermarked join or timer would drop late data and could not retract rows it has already
emitted. These jobs persist minimal state per order instead, and recompute only the orders
affected by each micro-batch.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.folds import MAX, SUM
from rowtide.functions.money import line_cents, try_narrow_to_bigint, sum_or_zero
from rowtide.functions.structs import named_struct
from rowtide.operators.frames import create_empty_df, union_all
from rowtide.operators.running import RunningAggregate
from rowtide.operators.skew import find_hot_keys, lookup_join
from rowtide.operators.timeline import Timeline
from rowtide.operators.versions import filter_valid_changes
from rowtide.runtime import cached, run_concurrently, resolve_output_folder
from rowtide.shop import ORDER_ITEMS, ORDERS, PENDING
from rowtide.sources.broker import StreamOptions
from rowtide.sources.keyed_table import KeyedTable
from rowtide.specs import DELETE, INSERT
from rowtide.streaming.runner import SEED, consume_changes


def match_items(inserts: DataFrame, tolerance: timedelta) -> DataFrame:
    """For each order insert, count and sum its item inserts within `tolerance` of its timestamp.

    `inserts` has `id` (the order ID), `at`, `cents` and, for items, `item_id` and `quantity`.
    Subtracting the running totals at the two window bounds avoids a range join.
    """
    event_time = F.col("at")
    is_item = F.col("item_id").isNotNull()
    items = inserts.filter(is_item).select(
        "id",
        "at",
        F.lit(0).alias("edge"),
        "item_id",
        F.lit(1).alias("lines"),
        line_cents("quantity", "cents").alias("line_cents"),
    )
    bounds = F.array(
        named_struct(at=event_time - tolerance, edge=F.lit(-1)),
        named_struct(at=event_time + tolerance, edge=F.lit(1)),
    )
    order_bounds = inserts.filter(~is_item).select(
        "id",
        event_time.alias("placed_at"),
        F.col("cents").alias("total_cents"),
        F.inline(bounds),
    )
    events = union_all([items, order_bounds])
    running_totals = {
        "item_count": (SUM, F.col("lines")),
        "items_cents": (SUM, F.col("line_cents")),
    }
    is_complete = (F.col("item_count") > 0) & F.col("items_cents").eqNullSafe(
        F.col("total_cents")
    )
    return (
        Timeline(events, ["id"], ["at", "edge", "item_id"])
        .scan(events, before=running_totals)
        .filter(F.col("edge") != 0)
        .groupBy("id", "placed_at", "total_cents")
        .agg(
            *(
                sum_or_zero(F.col("edge") * F.col(name)).alias(name)
                for name in running_totals
            )
        )
        .withColumns(
            {
                "complete": is_complete,
                "items_cents": try_narrow_to_bigint(F.col("items_cents")),
            }
        )
    )


class OrderItemMatches:
    """Incrementally match order inserts to their item inserts, regardless of arrival order."""

    def __init__(self, spark: SparkSession, folder: str, tolerance: timedelta):
        dedup_keys = ["id", "at", "item_id", "quantity", "cents"]
        self._within = tolerance
        self._inserts = RunningAggregate(
            spark, f"{folder}/inserts", dedup_keys, {"seen": MAX}
        )
        self.matches = KeyedTable(
            spark, f"{folder}/matches", ["id", "placed_at", "total_cents"]
        )

    def apply(self, orders: DataFrame, items: DataFrame, commit_id: str) -> None:
        """Apply raw order and item changes. Retry a failed call with the same `commit_id`."""
        is_insert = (F.col("_op") == INSERT) & F.col("id").isNotNull()
        insert_dfs = [
            orders.filter(is_insert).selectExpr(
                "id", "_source_ts AS at", "total_cents AS cents"
            ),
            items.filter(is_insert & F.col("order_id").isNotNull()).selectExpr(
                "order_id AS id",
                "_source_ts AS at",
                "id AS item_id",
                "quantity",
                "price_cents AS cents",
            ),
        ]
        new_inserts = self._inserts.advance(
            union_all(insert_dfs).withColumn("seen", F.lit(True)), commit_id
        )
        # New rows affect orders within the tolerance, whose items can be up to twice as far away.
        time_ranges = new_inserts.groupBy("id").agg(
            F.min("at").alias("first"), F.max("at").alias("last")
        )
        margin = F.when(F.col("item_id").isNull(), self._within).otherwise(
            2 * self._within
        )
        is_in_range = F.col("at").between(
            F.col("first") - margin, F.col("last") + margin
        )
        with cached(
            self._inserts.table.lookup(time_ranges).filter(is_in_range)
        ) as inserts:
            self.matches.upsert(match_items(inserts, self._within))


def stream_order_item_match(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    options: StreamOptions = StreamOptions(),
    tolerance: timedelta = timedelta(seconds=60),
) -> DataFrame:
    """Match new orders to their items across two topics, setting `complete` if the totals agree."""
    folder = f"{resolve_output_folder(spark, target)}/order_item_match"
    specs = [ORDERS, ORDER_ITEMS]
    matcher = OrderItemMatches(spark, folder, tolerance)
    consume_changes(spark, data_dir, specs, matcher.apply, folder, options)
    if not matcher.matches.exists():
        matcher.apply(
            *(create_empty_df(spark, spec.raw_schema) for spec in specs), SEED
        )
    return matcher.matches.read()


class StalledOrders:
    """Track orders that were still pending `timeout` after they were placed.

    The clock is the latest source commit timestamp, so an idle source causes no false alerts.
    Orders with no status change or delete by their deadline are stored in a watch list, where
    `raised` is set once the deadline has passed.
    """

    def __init__(self, spark: SparkSession, folder: str, timeout: timedelta):
        self._patience = timeout
        self._marks = RunningAggregate(
            spark,
            f"{folder}/marks",
            ["id", "_source_ts"],
            {"placed": MAX, "moved": MAX},
        )
        self._clock = RunningAggregate(
            spark, f"{folder}/clock", ["table_name"], {"_source_ts": MAX}
        )
        self.watched = KeyedTable(spark, f"{folder}/watched", ["id"])

    def apply(self, changes: DataFrame, commit_id: str) -> None:
        """Apply raw order changes. Retry a failed call with the same `commit_id`."""
        op, status = F.col("_op"), F.col("status")
        changes = filter_valid_changes(changes, ORDERS).withColumns(
            {
                "table_name": F.lit(ORDERS.name),
                "placed": (op == INSERT) & (status == PENDING),
                "moved": (op == DELETE) | (status != PENDING),
            }
        )
        state_updates = [
            partial(
                self._marks.advance,
                changes.filter(F.col("placed") | F.col("moved")),
                commit_id,
            ),
            partial(self._clock.advance, changes, commit_id),
        ]
        updated_events, _ = run_concurrently(changes.sparkSession, state_updates)

        is_overdue = (
            F.col("deadline")
            < self._clock.table.read().agg(F.max("_source_ts")).scalar()
        )
        events = updated_events.select("id", "_source_ts", "new.*")
        if not self.watched.exists():
            self.watched.replace(self._slow(events).withColumn("raised", is_overdue))
            return

        # Only a new placement requires an order's event history. For any other order, its watch
        # list row summarizes that history, and another status change cannot add it to the list.
        newly_overdue = self.watched.read().filter(~F.col("raised") & is_overdue)
        stale_rows = self.watched.lookup(
            events.select("id").union(newly_overdue.select("id")).distinct()
        )
        event_dfs = [
            events,
            self._marks.table.lookup(events.filter("placed").select("id").distinct()),
            stale_rows.selectExpr("id", "placed_at AS _source_ts", "true AS placed"),
            stale_rows.selectExpr("id", "moved_at AS _source_ts", "true AS moved"),
        ]
        with cached(stale_rows), cached(union_all(event_dfs)) as events:
            self.watched.exchange(
                stale_rows, self._slow(events).withColumn("raised", is_overdue)
            )

    def _slow(self, events: DataFrame) -> DataFrame:
        event_time = F.col("_source_ts")
        moved_at = F.col("moved_at")
        placements = (
            events.filter("placed")
            .groupBy("id")
            .agg(F.min(event_time).alias("placed_at"))
        )
        return (
            lookup_join(
                events, placements, ["id"], "inner", find_hot_keys(events, ["id"])
            )
            .groupBy(
                "id",
                "placed_at",
                (F.col("placed_at") + self._patience).alias("deadline"),
            )
            .agg(
                F.min(
                    F.when(
                        F.col("moved") & (event_time >= F.col("placed_at")), event_time
                    )
                ).alias("moved_at")
            )
            .filter(moved_at.isNull() | (moved_at > F.col("deadline")))
        )

    def alerts(self) -> DataFrame:
        return self.watched.read().filter("raised").drop("raised")


def stream_stalled_orders(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    options: StreamOptions = StreamOptions(),
    timeout: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Alert on new orders pending for longer than `timeout`.

    An alert is retracted if late data shows that the order progressed by its deadline.
    """
    folder = f"{resolve_output_folder(spark, target)}/stalled_orders"
    stalled_orders = StalledOrders(spark, folder, timeout)
    consume_changes(spark, data_dir, [ORDERS], stalled_orders.apply, folder, options)
    if not stalled_orders.watched.exists():
        stalled_orders.apply(create_empty_df(spark, ORDERS.raw_schema), SEED)
    return stalled_orders.alerts()
