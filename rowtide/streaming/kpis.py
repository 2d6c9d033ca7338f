"""Incrementally maintained dashboard KPIs. Cost scales with batch size, not total history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.defaults import BROKER_AS_OF
from rowtide.functions.folds import MAX, SUM
from rowtide.functions.money import sum_or_zero
from rowtide.functions.times import as_utc, timestamp_literal, utc_now
from rowtide.operators.frames import create_labels_df, create_empty_df, union_all
from rowtide.operators.running import Replica, RunningAggregate, to_signed_deltas
from rowtide.operators.versions import IGNORE_DELETES, filter_row_images
from rowtide.plans.dashboard.figures import compute_kpis, period_measures
from rowtide.plans.dashboard.periods import (
    RANGE_KEYS,
    crosses_period_boundary,
    periods_at,
    tag_periods,
)
from rowtide.runtime import resolve_output_folder
from rowtide.shop import CUSTOMERS, ORDER_FACT_COLUMNS, ORDERS
from rowtide.sources.broker import StreamOptions
from rowtide.sources.dataset import read_raw
from rowtide.sources.saved_table import SavedTable
from rowtide.streaming.runner import SEED, consume_changes


class LiveKpis:
    """Maintains KPIs in persisted stages: cleaned orders, customer-range totals and range totals.

    The middle stage makes the distinct buyer count additive: a customer counts while they have
    orders in the range. As time advances, only orders that cross a range boundary are
    re-aggregated. The totals store their own as-of timestamp, which keeps the two consistent across
    retries. That timestamp is `as_of`, or the time of each update if `as_of` is None.
    """

    def __init__(self, spark: SparkSession, folder: str, as_of: datetime | None):
        self._as_of = as_of
        self._counted_at = None
        self._measures = period_measures()
        self._sums = [*self._measures, "buyers", "customers"]
        self._orders = Replica(
            spark, f"{folder}/orders", ORDERS, ORDER_FACT_COLUMNS, IGNORE_DELETES
        )
        self._accounts = RunningAggregate(
            spark,
            f"{folder}/accounts",
            ["customer_id", "range_key"],
            {**dict.fromkeys(self._measures, SUM), "customers": MAX, "as_of": MAX},
        )
        self._totals = RunningAggregate(
            spark,
            f"{folder}/totals",
            ["range_key"],
            {**dict.fromkeys(self._sums, SUM), "as_of": MAX},
        )
        self.published = SavedTable(spark, f"{folder}/kpis")

    def counted_at(self) -> datetime | None:
        """Return the as-of timestamp of the persisted totals."""
        self._totals.follow(self._accounts, self._range_differences)
        if self._counted_at is None and self._totals.table.exists():
            self._counted_at = self._totals.table.read().agg(F.max("as_of")).first()[0]
        return self._counted_at

    def apply(
        self, orders: DataFrame, customers: DataFrame, commit_id: str | None = None
    ) -> None:
        """Apply raw changes and publish the KPIs. Retry a failed call with the same `commit_id`."""
        now = as_utc(self._as_of or utc_now())
        previous_as_of = self.counted_at() or now
        if now < previous_as_of:
            raise ValueError(
                f"the saved KPIs are for {previous_as_of} and cannot go back to {now}"
            )
        old_periods = periods_at(previous_as_of)
        new_periods = periods_at(now)
        # A retried commit does not advance the totals to `now`, so invalidate the cached timestamp
        # whenever time has advanced.
        self._counted_at = now if previous_as_of == now else None

        period_deltas = [
            tag_periods(
                to_signed_deltas(self._orders.merge(orders, commit_id)), old_periods
            )
        ]
        if previous_as_of < now:
            boundary_orders = self._orders.rows().filter(
                crosses_period_boundary(old_periods, new_periods)
            )
            period_deltas.append(
                tag_periods(boundary_orders.withColumn("sign", F.lit(-1)), old_periods)
            )
            period_deltas.append(
                tag_periods(boundary_orders.withColumn("sign", F.lit(1)), new_periods)
            )
        order_deltas = union_all(period_deltas).withColumns(
            {name: F.col("sign") * value for name, value in self._measures.items()}
        )
        sign_ups = filter_row_images(customers).select(
            F.col("id").alias("customer_id"),
            F.lit("all").alias("range_key"),
            F.lit(1).alias("customers"),
        )
        self._accounts.advance(
            union_all([order_deltas, sign_ups]).withColumn(
                "as_of", timestamp_literal(now)
            ),
            commit_id,
        )
        self._totals.follow(self._accounts, self._range_differences)
        self.published.replace(self._kpis())

    def _range_differences(self, account_transitions: DataFrame) -> DataFrame:
        is_buyer = F.col("customer_id").isNotNull() & (F.col("orders") > 0)
        deltas = to_signed_deltas(account_transitions, "customer_id", "range_key")
        deltas = deltas.withColumn("buyers", is_buyer.cast("int"))
        return deltas.withColumns(
            {name: F.col("sign") * F.col(name) for name in self._sums}
        )

    def _kpis(self) -> DataFrame:
        stored_totals = self._totals.table.read()
        ranges = create_labels_df(
            stored_totals.sparkSession, ({"range_key": key} for key in RANGE_KEYS)
        )
        totals = (
            union_all([ranges, stored_totals])
            .groupBy("range_key")
            .agg(*(sum_or_zero(name).alias(name) for name in self._sums))
        )
        total_customers = F.sum("customers").over(Window.partitionBy())
        return compute_kpis(totals.withColumn("active_customers", total_customers))


def live_kpis_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    options: StreamOptions = StreamOptions(),
    as_of: datetime = BROKER_AS_OF,
    follow_clock: bool = False,
) -> DataFrame:
    """Publish KPIs for the four ranges from the raw logs, then refresh them on each micro-batch.

    With `follow_clock`, the ranges are relative to each batch's processing time instead of `as_of`.
    """
    folder = f"{resolve_output_folder(spark, target)}/live_kpis"
    specs = [ORDERS, CUSTOMERS]
    kpis = LiveKpis(spark, folder, None if follow_clock else as_of)
    is_first_run = not kpis.published.exists()
    if is_first_run:
        kpis.apply(*(read_raw(spark, data_dir, spec) for spec in specs), SEED)
    consume_changes(spark, data_dir, specs, kpis.apply, folder, options)
    if not is_first_run and kpis.counted_at() != as_of:
        kpis.apply(*(create_empty_df(spark, spec.raw_schema) for spec in specs))
    return kpis.published.read()
