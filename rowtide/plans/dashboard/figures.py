"""Dashboard metrics, from one row per order. All date ranges are computed in a single pass."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.money import (
    cents_to_dollars,
    mean_dollars,
    sum_or_zero,
    widen_to_decimal,
)
from rowtide.functions.structs import named_struct
from rowtide.functions.times import timestamp_literal, format_timestamp
from rowtide.operators.frames import create_labels_df, union_all
from rowtide.operators.ranking import top_n
from rowtide.plans.dashboard.periods import Period, tag_current_periods, tag_periods
from rowtide.shop import DELIVERED, STATUS_FLOW, status_to_stage

RECENT_ORDERS_LIMIT = 40


def period_measures() -> dict[str, Column]:
    """Return expressions for a range-tagged order's contribution to that range's exact totals."""
    is_current = F.col("is_current")
    cents = widen_to_decimal(F.col("total_cents"))
    is_delivered = is_current & (F.col("status") == DELIVERED)
    measures = {}
    for prefix, condition in (
        ("", is_current),
        ("prev_", ~is_current),
        ("delivered_", is_delivered),
    ):
        measures[f"{prefix}orders"] = F.when(condition, 1)
        measures[f"{prefix}priced"] = F.when(condition & cents.isNotNull(), 1)
        measures[f"{prefix}cents"] = F.when(condition, cents)
    return {name: F.coalesce(value, F.lit(0)) for name, value in measures.items()}


def compute_period_totals(orders: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Sum `period_measures` and count distinct `buyers` per range, including empty ranges."""
    sums = (F.sum(value).alias(name) for name, value in period_measures().items())
    buyers = F.count_distinct(F.when(F.col("is_current"), F.col("customer_id"))).alias(
        "buyers"
    )
    ranges = create_labels_df(
        orders.sparkSession, ({"range_key": p.range_key} for p in periods)
    )
    return (
        union_all([ranges, tag_periods(orders, periods)])
        .groupBy("range_key")
        .agg(*sums, buyers)
    )


def with_customer_count(totals: DataFrame, customers: DataFrame) -> DataFrame:
    """Add `active_customers`, the count of all customers, with or without orders in the range."""
    return totals.withColumn("active_customers", customers.agg(F.count("*")).scalar())


def _kpi_columns() -> list[Column]:
    return [
        cents_to_dollars(F.col("cents")).alias("revenue_usd"),
        F.col("orders").alias("total_orders"),
        _avg_order_value("").alias("avg_order_value"),
        cents_to_dollars(F.col("delivered_cents")).alias("delivered_revenue"),
        F.col("delivered_orders"),
        F.col("buyers").alias("buying_customers"),
        F.col("active_customers"),
    ]


def _avg_order_value(prefix: str) -> Column:
    return F.coalesce(
        mean_dollars(F.col(f"{prefix}cents"), F.col(f"{prefix}priced")), F.lit(0.0)
    )


def _delta_columns() -> list[Column]:
    cents = F.col("cents")
    prev_cents = F.col("prev_cents")
    # Compare averages over a common denominator so that exact halves round correctly.
    priced = F.greatest("priced", F.lit(1))
    prev_priced = F.col("prev_priced")
    return [
        percent_change(cents, prev_cents).alias("revenue_delta_pct"),
        percent_change(F.col("orders"), F.col("prev_orders")).alias("orders_delta_pct"),
        percent_change(cents * prev_priced, prev_cents * priced).alias("aov_delta_pct"),
    ]


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percent change between two integers, or null if `previous` is 0.

    The result is rounded half to even, to one decimal place.
    """
    tenths = F.try_divide(
        ((current - previous) * 1000).cast("double"), previous.cast("double")
    )
    return F.rint(tenths) / 10 + 0.0


def whole_percent(part: Column, total: Column) -> Column:
    """Return `part` as an integer percentage of `total`, rounded half up, or 0 if `total` is 0."""
    pct = F.try_divide((part * 100).cast("double"), total.cast("double"))
    return F.coalesce(F.floor(pct + 0.5), F.lit(0))


def compute_kpis(totals: DataFrame) -> DataFrame:
    """Compute each range's current and previous period KPIs from totals with a customer count."""
    return totals.select(
        "range_key",
        *_kpi_columns(),
        cents_to_dollars(F.col("prev_cents")).alias("prev_revenue"),
        "prev_orders",
        _avg_order_value("prev_").alias("prev_aov"),
    )


def compute_deltas(orders: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Compute period-over-period changes and the delivered share of revenue for each range."""
    realized_pct = whole_percent(F.col("delivered_cents"), F.col("cents")).alias(
        "realized_pct"
    )
    return compute_period_totals(orders, periods).select(
        "range_key", *_delta_columns(), realized_pct
    )


def compute_breakdown(
    orders: DataFrame, periods: Sequence[Period], dimension: str
) -> DataFrame:
    """Aggregate each range's `orders` and `revenue` by "status" or by "date" (as a string).

    Both breakdowns share a small pre-aggregate, which Spark computes once if a plan uses both.
    """
    pre_aggregated = (
        tag_current_periods(orders, periods)
        .groupBy("range_key", "status", F.col("created_at").cast("date").alias("date"))
        .agg(
            F.count("*").alias("orders"),
            F.sum(widen_to_decimal(F.col("total_cents"))).alias("cents"),
        )
        .withColumn("date", F.col("date").cast("string"))
    )
    return pre_aggregated.groupBy("range_key", dimension).agg(
        F.sum("orders").alias("orders"),
        cents_to_dollars(sum_or_zero("cents")).alias("revenue"),
    )


def compute_status_mix(by_status: DataFrame) -> DataFrame:
    """Filter a status breakdown to the statuses in `STATUS_FLOW` and add their `stage`."""
    with_stage = by_status.withColumn("stage", status_to_stage(F.col("status")))
    known_statuses = with_stage.filter(F.col("stage").isNotNull())
    return known_statuses.select("range_key", "status", "stage", "orders", "revenue")


def compute_funnel(by_status: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Count each range's orders at or beyond each stage and compute the drop-off between stages."""
    stages = create_labels_df(
        by_status.sparkSession,
        (
            {"range_key": period.range_key, "stage": stage, "status": status}
            for period in periods
            for stage, status in enumerate(STATUS_FLOW, start=1)
        ),
    )
    counts = (
        union_all([stages, compute_status_mix(by_status)])
        .groupBy("range_key", "stage", "status")
        .agg(sum_or_zero("orders").alias("orders"))
    )
    stage_window = Window.partitionBy("range_key").orderBy("stage")
    forward_window = stage_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    pct = whole_percent(F.col("reached"), F.first("reached").over(stage_window)).cast(
        "int"
    )
    return (
        counts.withColumn("reached", F.sum("orders").over(forward_window))
        .withColumn("pct", pct)
        .withColumn("dropoff", F.lag("pct").over(stage_window) - F.col("pct"))
        .drop("orders")
    )


def recent_orders(
    orders: DataFrame, periods: Sequence[Period], limit: int = RECENT_ORDERS_LIMIT
) -> DataFrame:
    """Return the most recent orders in each range.

    Ranges have no upper bound, so each result is a prefix of the widest range's result and a
    single top-k is enough.
    """
    candidates = orders.filter(
        F.col("created_at")
        >= timestamp_literal(min(period.start for period in periods))
    )
    latest_orders = top_n(
        candidates, limit, F.desc("created_at"), F.asc_nulls_last("id")
    )
    return tag_current_periods(latest_orders, periods).select(
        "range_key",
        "position",
        "id",
        "status",
        cents_to_dollars(F.col("total_cents")).alias("amount"),
        format_timestamp(F.col("created_at")).alias("created_at"),
    )


def build_drill_down_filter(
    status: str | None = None, day: date | None = None
) -> Column:
    """Build a predicate that filters recent orders by status, day or both."""
    predicate = F.lit(True)
    if status is not None:
        predicate &= F.col("status") == status
    if day is not None:
        predicate &= F.col("created_at").startswith(day.isoformat())
    return predicate


def build_dashboard(
    orders: DataFrame, customers: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """Build one nested row per range containing all dashboard data."""
    metrics = ["orders", "revenue"]
    sections = {
        "by_status": (
            compute_breakdown(orders, periods, "status"),
            "status",
            ["status", *metrics],
        ),
        "revenue_by_day": (
            compute_breakdown(orders, periods, "date"),
            "date",
            ["date", *metrics],
        ),
        "recent_orders": (
            recent_orders(orders, periods),
            "position",
            ["id", "status", "amount", "created_at"],
        ),
    }
    kpis = with_customer_count(
        compute_period_totals(orders, periods), customers
    ).select(
        "range_key", F.struct(*_kpi_columns(), *_delta_columns()).alias("headline")
    )
    section_dfs = (
        df.select(
            "range_key",
            named_struct(
                last=F.isnull(key), key=F.col(key), entry=F.struct(*fields)
            ).alias(name),
        )
        for name, (df, key, fields) in sections.items()
    )
    return (
        union_all([kpis, *section_dfs])
        .groupBy("range_key")
        .agg(
            F.max("headline").alias("headline"),
            *(
                F.sort_array(F.collect_list(name))["entry"].alias(name)
                for name in sections
            ),
        )
        .select("range_key", "headline.*", *sections)
    )
