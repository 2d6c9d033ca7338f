"""Incrementally maintained revenue totals that handle inserts, updates and deletes.

A replica converts raw changes into before/after row transitions. The old row's contribution is
subtracted and the new row's is added, so only the affected groups are written. Replayed and
superseded changes produce no transition, so they are no-ops.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.folds import MAX, SUM
from rowtide.functions.money import try_narrow_to_bigint, widen_to_decimal
from rowtide.operators.frames import union_all
from rowtide.operators.running import Replica, RunningAggregate, to_signed_deltas
from rowtide.operators.versions import build_change_struct, filter_valid_changes
from rowtide.shop import CUSTOMERS, ORDER_FACT_COLUMNS, ORDERS

_TOTAL_AGGREGATES = {"orders": SUM, "revenue_cents": SUM}


def _totals(
    spark: SparkSession, path: str, group_columns: Sequence[str]
) -> RunningAggregate:
    is_empty = F.col("orders") == 0
    return RunningAggregate(
        spark, path, group_columns, _TOTAL_AGGREGATES, is_spent=is_empty
    )


def _read_totals_in_cents(totals: RunningAggregate) -> DataFrame:
    return totals.table.read().withColumn(
        "revenue_cents", try_narrow_to_bigint(F.col("revenue_cents"))
    )


def _compute_revenue_deltas(order_transitions: DataFrame) -> DataFrame:
    return to_signed_deltas(order_transitions).withColumns(
        {
            "date": F.col("created_at").cast("date"),
            "orders": F.col("sign"),
            "revenue_cents": F.col("sign")
            * widen_to_decimal(F.coalesce("total_cents", F.lit(0))),
        }
    )


class DailyRevenue:
    """`orders` and `revenue_cents` of current orders by `group_columns`: "date", "status" or both."""

    def __init__(self, spark: SparkSession, folder: str, group_columns: Sequence[str]):
        self._orders = Replica(spark, f"{folder}/orders", ORDERS, ORDER_FACT_COLUMNS)
        self._totals = _totals(spark, f"{folder}/totals", group_columns)

    def exists(self) -> bool:
        return self._totals.table.exists()

    def apply(self, changes: DataFrame, commit: str | None = None) -> None:
        """Apply raw order changes, first completing any batch interrupted between its two writes."""
        self._totals.follow(self._orders, _compute_revenue_deltas)
        self._orders.merge(changes, commit)
        self._totals.follow(self._orders, _compute_revenue_deltas)

    def read(self) -> DataFrame:
        return _read_totals_in_cents(self._totals)


class CityRevenue:
    """`orders` and `revenue_cents` of current orders, grouped by the customer's current city.

    Totals are also stored per customer, so a city change updates one row regardless of the order
    count. Orders that arrive before their customer are held there until the customer arrives.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._orders = Replica(spark, f"{folder}/orders", ORDERS, ORDER_FACT_COLUMNS)
        self._accounts = RunningAggregate(
            spark,
            f"{folder}/accounts",
            ["customer_id"],
            {"customer": MAX, **_TOTAL_AGGREGATES},
        )
        self._cities = _totals(spark, f"{folder}/totals", ["city"])

    def exists(self) -> bool:
        return self._cities.table.exists()

    def apply(
        self, order_changes: DataFrame, customer_changes: DataFrame, commit: str
    ) -> None:
        """Apply raw order and customer changes. Retry a failed call with the same `commit`."""
        customers = filter_valid_changes(customer_changes, CUSTOMERS).select(
            F.col("id").alias("customer_id"),
            build_change_struct(CUSTOMERS, ["city"]).alias("customer"),
        )
        order_deltas = _compute_revenue_deltas(
            self._orders.merge(order_changes, commit)
        )
        account_deltas = to_signed_deltas(
            self._accounts.advance(union_all([order_deltas, customers]), commit)
        )
        active_deltas = account_deltas.filter(
            ~F.col("customer.is_deleted") & (F.col("orders") != 0)
        )
        city_deltas = active_deltas.select(
            "customer.city",
            *((F.col("sign") * F.col(name)).alias(name) for name in _TOTAL_AGGREGATES),
        )
        self._cities.advance(city_deltas.filter(F.col("city").isNotNull()), commit)

    def read(self) -> DataFrame:
        return _read_totals_in_cents(self._cities)
