"""Each model beats its baseline on holdout data and handles edge cases and missing data."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from functools import partial
from itertools import compress

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from rowtide.learning.cancellation import cancellation_risk
from rowtide.learning.delivery import delivery_time_estimate
from rowtide.learning.forecast import forecast, revenue_forecast
from rowtide.learning.recommendations import product_recommendations
from rowtide.learning.segments import RFM_FEATURES, assign, customer_segments
from rowtide.runtime import run_concurrently
from rowtide.shop import CAPTURED_TABLES
from rowtide.sources.saved_table import SavedTable
from tests.support import (
    query_duckdb,
    assert_same_rows,
    change,
    expected_rows,
    collect_dicts,
    write_shop,
)

HOLDOUT = datetime(2025, 4, 1)
LAST_CUTOFF = datetime(2025, 4, 16)


@pytest.fixture(params=["awkward_shop", "empty_shop"])
def hard_shop(request):
    return request.getfixturevalue(request.param)


def read_saved_row(spark, target, name):
    return SavedTable(spark, f"{target}/{name}").read().first()


def test_cancellation_risk_meets_auc_threshold(spark, large_shop, target):
    scored = cancellation_risk(spark, large_shop, target).toPandas()
    n_pos = scored.cancelled.sum()
    n_neg = (~scored.cancelled).sum()
    u_statistic = scored.risk.rank()[scored.cancelled].sum() - n_pos * (n_pos + 1) / 2
    auc = u_statistic / n_pos / n_neg
    assert auc >= 0.6
    assert read_saved_row(
        spark, target, "cancellation_risk_quality"
    ).auc == pytest.approx(auc, abs=1e-3)


def test_every_holdout_order_gets_label_and_risk_score(as_if_large, hard_shop):
    scored = cancellation_risk(as_if_large, hard_shop)
    labels_sql = """
        SELECT *, EXISTS (
            FROM orders_raw d WHERE d.id = p.id AND _op = 'd'
            AND _source_ts BETWEEN placed_at AND placed_at + INTERVAL 7 DAY) AS cancelled
        FROM (SELECT id, min(_source_ts) AS placed_at FROM orders_raw WHERE _op = 'c' GROUP BY id) p
        WHERE id IS NOT NULL AND placed_at >= '2025-04-01'"""
    assert_same_rows(scored.drop("risk"), query_duckdb(hard_shop, labels_sql))
    assert all(0 <= row.risk <= 1 for row in scored.collect())


def test_delivery_estimates_beat_median_baseline(spark, large_shop, target):
    scored = delivery_time_estimate(spark, large_shop, target).toPandas()
    mae = (scored.predicted_hours - scored.actual_hours).abs().mean()
    metrics = read_saved_row(spark, target, "delivery_time_quality")
    assert metrics.model_error_hours == pytest.approx(mae)
    assert mae <= 0.85 * metrics.baseline_error_hours


def test_every_shipment_gets_an_estimate(as_if_large, hard_shop):
    scored = delivery_time_estimate(as_if_large, hard_shop)
    shipments_sql = """
        SELECT id, shipped_at, if(micros >= 0, micros / 3.6e9, NULL) AS actual_hours
        FROM (
            SELECT id, min(_source_ts) FILTER (status = 'shipped') AS shipped_at,
                   epoch_us(min(_source_ts) FILTER (status = 'delivered')) - epoch_us(shipped_at)
                       AS micros
            FROM orders_raw WHERE _op IN ('c', 'u') AND id IS NOT NULL GROUP BY id)
        WHERE shipped_at >= '2025-04-01'"""
    assert_same_rows(
        scored.drop("predicted_hours"), query_duckdb(hard_shop, shipments_sql)
    )
    assert all(0 <= row.predicted_hours < math.inf for row in scored.collect())


def test_forecast_beats_recent_mean_baseline(spark, large_shop, target):
    forecasts = revenue_forecast(spark, large_shop, target).toPandas()
    daily_totals = forecasts.groupby("date")[["actual_cents", "forecast_cents"]].sum()
    mae = (daily_totals.forecast_cents - daily_totals.actual_cents).abs().mean()
    metrics = read_saved_row(spark, target, "revenue_forecast_quality")
    assert metrics.model_error_cents == pytest.approx(mae)
    assert mae <= 0.85 * metrics.baseline_error_cents


def test_every_known_city_gets_two_week_forecast(as_if_large, hard_shop):
    cities = {
        row["id"]: row["city"] for row in expected_rows(hard_shop, "current_customers")
    }
    revenue = Counter()
    for order in expected_rows(hard_shop, "current_orders"):
        if order["created_at"] and cities.get(order["customer_id"]) is not None:
            city_day = cities[order["customer_id"]], order["created_at"].date()
            revenue[city_day] += order["total_cents"] or 0
    days = [datetime(2025, 4, day).date() for day in range(16, 30)]
    known_cities = {city for city, day in revenue if day < days[0]}
    expected = [
        {"city": c, "date": d, "actual_cents": revenue[c, d]}
        for c in known_cities
        for d in days
    ]
    forecasts = revenue_forecast(as_if_large, hard_shop)
    assert_same_rows(forecasts.drop("forecast_cents"), expected)
    assert all(0 <= row.forecast_cents < math.inf for row in forecasts.collect())


@pytest.fixture(scope="module")
def altered_future(tmp_path_factory, small_shop) -> str:
    """A copy of `small_shop` with synthetic outcomes for orders placed after the cutoffs."""
    tables = {
        spec.raw_name: pq.read_table(
            f"{small_shop}/{spec.raw_name}.parquet"
        ).to_pylist()
        for spec in CAPTURED_TABLES
    }
    orders, items = tables["orders_raw"], tables["order_items_raw"]
    is_pre_cutoff = (
        min(r["_source_ts"], r["created_at"] or datetime.max) < LAST_CUTOFF
        for r in orders
    )
    future_ids = {row["id"] for row in orders} - {
        row["id"] for row in compress(orders, is_pre_cutoff)
    }
    for row in orders[:]:
        if (
            row["id"] in future_ids
            and row["status"] == "delivered"
            and row["_op"] == "u"
        ):
            row.update(
                total_cents=999_999, _source_ts=row["_source_ts"] + timedelta(days=9)
            )
        if row["id"] in future_ids and row["_op"] == "c" and row["id"] % 2:
            cancelled_at = row["_source_ts"] + timedelta(days=6)
            orders.append(change(row["id"], 2**62, "d", _source_ts=cancelled_at))
    future_items = [row for row in items if row["order_id"] in future_ids]
    items += [
        row | {"id": -n, "product_id": 5} for n, row in enumerate(future_items, start=9)
    ]
    assert len(future_ids) > 100
    return write_shop(tmp_path_factory.mktemp("altered"), **tables)


@pytest.mark.parametrize(
    "job, prediction",
    [
        (cancellation_risk, ["id", "round(risk, 6)"]),
        (delivery_time_estimate, ["id", "round(predicted_hours, 4)"]),
        (revenue_forecast, ["city", "date", "round(forecast_cents, 2)"]),
        (product_recommendations, ["customer_id", "position", "product_id"]),
    ],
)
def test_post_cutoff_data_does_not_leak_into_predictions(
    spark, small_shop, altered_future, job, prediction
):
    def predict(data_dir: str) -> list[dict]:
        return collect_dicts(job(spark, data_dir).selectExpr(*prediction))

    tasks = (partial(predict, data_dir) for data_dir in (small_shop, altered_future))
    original_predictions, altered_predictions = run_concurrently(spark, tasks)
    assert original_predictions
    assert_same_rows(altered_predictions, original_predictions)


def test_forecast_uses_old_orders_without_being_biased_by_them(spark):
    first_day = date(2025, 4, 16)
    rows = [("Oslo", first_day - timedelta(days=age), 700) for age in range(1, 71)]
    rows += [
        ("Lima", first_day - timedelta(weeks=20), 700),
        ("Lima", date(1969, 1, 1), 10**6),
    ]
    daily_df = spark.createDataFrame(rows, "city string, date date, cents bigint")
    forecasts = dict(
        forecast(daily_df, first_day, days=1).select("city", "forecast_cents").collect()
    )
    assert 0 < forecasts["Lima"] < 1 and forecasts["Oslo"] == pytest.approx(
        700, rel=0.05
    )


def test_segments_are_compact_and_reproducible_from_saved_model(
    spark, large_shop, target
):
    segments_df = customer_segments(spark, large_shop, target)
    buyers = segments_df.toPandas()
    features = np.log1p(buyers[list(RFM_FEATURES)])
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(buyers.segment).transform("mean")
    assert set(buyers.segment) == set(range(5))
    assert (residuals**2).to_numpy().sum() <= 0.4 * (features**2).to_numpy().sum()
    saved_model = PipelineModel.load(f"{target}/segment_model")
    assert_same_rows(assign(segments_df.drop("segment"), saved_model), segments_df)


def test_every_buyer_gets_a_segment(as_if_large, hard_shop):
    as_of = datetime(2025, 4, 30, 12)
    orders_by_customer = defaultdict(list)
    for order in expected_rows(hard_shop, "current_orders"):
        if (
            order["customer_id"] is not None
            and (order["created_at"] or datetime.max) <= as_of
        ):
            orders_by_customer[order["customer_id"]].append(order)
    expected = [
        {
            "customer_id": customer,
            "recency_days": (
                as_of.date() - max(order["created_at"] for order in orders).date()
            ).days,
            "orders": len(orders),
            "spend_cents": max(sum(order["total_cents"] or 0 for order in orders), 0),
        }
        for customer, orders in orders_by_customer.items()
    ]
    segments_df = customer_segments(as_if_large, hard_shop)
    assert_same_rows(
        segments_df.where("segment BETWEEN 0 AND 4").drop("segment"), expected
    )


def bought_before_and_after(data_dir):
    orders = {row["id"]: row for row in expected_rows(data_dir, "current_orders")}
    product_ids = {row["id"] for row in expected_rows(data_dir, "current_products")}
    train = defaultdict(set)
    holdout = defaultdict(set)
    for item in expected_rows(data_dir, "current_items"):
        order = orders.get(item["order_id"], {})
        is_attributed = order.get("created_at") and order["customer_id"] is not None
        if item["product_id"] in product_ids and is_attributed:
            split = train if order["created_at"] < HOLDOUT else holdout
            split[order["customer_id"]].add(item["product_id"])
    return train, holdout


def test_recommendations_beat_popularity_baseline(spark, large_shop, target):
    train, holdout = bought_before_and_after(large_shop)
    buyer_counts = Counter(product for bought in train.values() for product in bought)
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = sum(
        len(
            holdout[customer].intersection(
                [p for p in popular[: len(bought) + 10] if p not in bought][:10]
            )
        )
        for customer, bought in train.items()
    )
    recommendations = product_recommendations(spark, large_shop, target).collect()
    hits = sum(row.product_id in holdout[row.customer_id] for row in recommendations)
    assert hits > baseline
    assert tuple(read_saved_row(spark, target, "product_recommendations_quality")) == (
        hits,
        baseline,
    )


def test_recommends_unpurchased_products_up_to_requested_count(as_if_large, hard_shop):
    train, _ = bought_before_and_after(hard_shop)
    sold = set().union(*train.values())
    recommended = defaultdict(dict)
    for row in product_recommendations(as_if_large, hard_shop, count=7).collect():
        recommended[row.customer_id][row.product_id] = row.position
    assert recommended.keys() <= train.keys()
    for customer, bought in train.items():
        assert recommended[customer].keys() <= sold - bought
        assert sorted(recommended[customer].values()) == list(
            range(1, min(len(sold - bought), 7) + 1)
        )
