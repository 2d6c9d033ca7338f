"""Tests comparing dashboard metrics with hand-calculated values."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from rowtide.plans.dashboard.figures import percent_change, whole_percent
from rowtide.plans.dashboard.live import (
    conversion_funnel,
    kpi_deltas,
    live_dashboard,
    live_kpis,
)
from rowtide.plans.dashboard.periods import periods_at
from rowtide.plans.serving.exports import export_revenue_csv
from tests.support import change, collect_sorted_tuples, write_shop

AS_OF = datetime(2024, 3, 10, 12)


@pytest.fixture(scope="module")
def four_orders(tmp_path_factory):
    """Write four orders: one updated, one deleted, one exactly on the 7-day boundary, one older."""

    def make_order(order_id, lsn, customer_id, status, cents, hours_ago):
        created_at = AS_OF - timedelta(hours=hours_ago)
        return change(
            order_id,
            lsn,
            customer_id=customer_id,
            status=status,
            total_cents=cents,
            created_at=created_at,
        )

    orders = [
        make_order(1, 104, 10, "delivered", 1000, 4),
        make_order(1, 100, 10, "pending", 1000, 4),
        make_order(2, 101, 20, "pending", 3000, 3),
        change(2, 105, "d"),
        make_order(3, 90, 30, "shipped", 2000, 7 * 24),
        make_order(4, 90, 10, "delivered", 4000, 9 * 24),
    ]
    customers = [change(10, 1), change(10, 2), change(20, 1), change(20, 2, "d")]
    return write_shop(
        tmp_path_factory.mktemp("four"), orders_raw=orders, customers_raw=customers
    )


@pytest.mark.parametrize(
    "deletes, kpis, deltas, funnel",
    [
        (
            "ignore",
            (60.0, 3, 20.0, 10.0, 1, 3, 2, 40.0, 1, 40.0),
            (50.0, 200.0, -50.0, 17),
            [(3, 100, None), (2, 67, 33), (2, 67, 0), (1, 33, 34)],
        ),
        (
            "apply",
            (30.0, 2, 15.0, 10.0, 1, 2, 1, 40.0, 1, 40.0),
            (-25.0, 100.0, -62.5, 33),
            [(2, 100, None), (2, 100, 0), (2, 100, 0), (1, 50, 50)],
        ),
    ],
)
def test_seven_day_kpis_deltas_and_funnel(
    spark, four_orders, deletes, kpis, deltas, funnel
):
    args = (spark, four_orders, "7d", AS_OF, deletes)
    assert collect_sorted_tuples(live_kpis(*args)) == [("7d", *kpis)]
    assert collect_sorted_tuples(kpi_deltas(*args)) == [("7d", *deltas)]
    assert [
        row[3:] for row in collect_sorted_tuples(conversion_funnel(*args))
    ] == funnel


def test_unknown_range_defaults_to_thirty_days(spark, four_orders):
    dashboard_df = live_dashboard(spark, four_orders, "fortnight", AS_OF)
    assert collect_sorted_tuples(dashboard_df, "range_key", "total_orders") == [
        ("30d", 4)
    ]


def test_revenue_export_writes_single_csv_sorted_by_date(spark, four_orders, tmp_path):
    export_revenue_csv(spark, four_orders, str(tmp_path), ["7d"], AS_OF)
    (csv_file,) = (tmp_path / "revenue-7d.csv").glob("*.csv")
    assert (
        csv_file.read_text()
        == "date,orders,revenue_usd\n2024-03-03,1,20.0\n2024-03-10,2,40.0\n"
    )


def test_today_starts_at_utc_midnight():
    local_evening = datetime(2024, 3, 9, 20, tzinfo=timezone(timedelta(hours=-8)))
    assert periods_at(local_evening, "today")[0].start == datetime(2024, 3, 10)


def test_percentages_handle_rounding_ties_and_zero_denominators(spark):
    changes = [(2003, 2000), (2005, 2000), (1997, 2000), (1, 0), (-50, -100)]
    ratios = [(1, 200), (-1, 200), (29, 200), (1, 0)]
    result_df = spark.range(1).select(
        *(
            percent_change(F.lit(current), F.lit(previous))
            for current, previous in changes
        ),
        *(whole_percent(F.lit(part), F.lit(total)) for part, total in ratios),
    )
    assert tuple(result_df.first()) == (0.2, 0.2, -0.2, None, -50.0, 1, 0, 15, 0)
