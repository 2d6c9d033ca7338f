"""Predict delivery times for shipped orders.

The model uses the median per destination city, which minimises absolute error, with shrinkage
toward the global median for cities with few deliveries. It is a table with one row per city.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.defaults import CURRENT_MONTH
from rowtide.functions.text import normalize_text
from rowtide.functions.times import timestamp_literal, seconds_between
from rowtide.operators.skew import find_hot_keys, lookup_join
from rowtide.plans.analytics.revenue import with_city_as_of
from rowtide.runtime import materialize, resolve_output_folder
from rowtide.shop import CUSTOMERS, DELIVERED, ORDERS, SHIPPED
from rowtide.sources.dataset import read_raw
from rowtide.sources.saved_table import publish
from rowtide.specs import INSERT, UPDATE

# Weight of the global median in each city's estimate, as a pseudo-count of deliveries.
PRIOR_DELIVERIES = 0.5


def shipments(order_log: DataFrame, customer_log: DataFrame) -> DataFrame:
    """Return shipped orders with their `destination` as of shipment and `actual_hours`, if known."""
    source_ts = F.col("_source_ts")
    status = F.col("status")
    changes = order_log.filter(
        F.col("id").isNotNull()
        & F.col("_op").isin(INSERT, UPDATE)
        & status.isin(SHIPPED, DELIVERED)
    )
    customer_id = F.col("customer_id")
    ship_event = F.when(
        status == SHIPPED, F.struct(source_ts, customer_id.isNull(), customer_id)
    )
    seconds = seconds_between(F.col("shipping._source_ts"), F.col("delivered_at"))
    hours = seconds.cast("double") / 3600
    shipped_orders = (
        changes.groupBy("id")
        .agg(
            F.min(ship_event).alias("shipping"),
            F.min(F.when(status == DELIVERED, source_ts)).alias("delivered_at"),
        )
        .filter(F.col("shipping").isNotNull())
        .select(
            "id",
            "shipping.customer_id",
            F.col("shipping._source_ts").alias("shipped_at"),
            F.when(hours >= 0, F.col("delivered_at")).alias("delivered_at"),
            F.when(hours >= 0, hours).alias("actual_hours"),
        )
    )
    shipped_changes = changes.filter(status == SHIPPED).withColumn(
        "shipped_at", source_ts
    )
    orders_with_city = with_city_as_of(
        shipped_orders, "shipped_at", customer_log, shipped_changes
    )
    destination = normalize_text(F.col("city")).alias("destination")
    return orders_with_city.select(
        "id", "shipped_at", "delivered_at", "actual_hours", destination
    )


def train(deliveries: DataFrame) -> DataFrame:
    """Estimate `hours` per `destination`. Always includes a fallback row with a null destination."""
    median = F.percentile_approx("actual_hours", 0.5)
    global_median = deliveries.agg(F.coalesce(median, F.lit(0.0)).alias("hours"))
    weighted_sum = F.count("*") * median + PRIOR_DELIVERIES * F.lit(
        global_median.first()["hours"]
    )
    city_estimates = (
        deliveries.filter(F.col("destination").isNotNull())
        .groupBy("destination")
        .agg((weighted_sum / (F.count("*") + PRIOR_DELIVERIES)).alias("hours"))
    )
    return city_estimates.unionByName(global_median, allowMissingColumns=True)


def predict(shipped_orders: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_hours`, and the global median as `baseline_hours`."""
    global_median = (
        model.filter(F.col("destination").isNull()).agg(F.max("hours")).scalar()
    )
    join_keys = ["destination"]
    return (
        lookup_join(
            shipped_orders,
            model,
            join_keys,
            "left",
            find_hot_keys(shipped_orders, join_keys),
        )
        .withColumn("baseline_hours", global_median)
        .withColumn("predicted_hours", F.coalesce("hours", "baseline_hours"))
        .drop("hours")
    )


def delivery_time_estimate(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    score_from: datetime = CURRENT_MONTH,
) -> DataFrame:
    """Estimate delivery time in hours for orders shipped at or after `score_from`.

    The model is trained only on changes committed before `score_from`. It is saved under `target`,
    along with the mean absolute error of the model and of a median baseline on the scored orders.
    """
    output_dir = resolve_output_folder(spark, target)
    cutoff = timestamp_literal(score_from)
    logs = (read_raw(spark, data_dir, spec) for spec in (ORDERS, CUSTOMERS))
    shipped_orders = materialize(shipments(*logs), "shipments")
    model = publish(
        train(shipped_orders.filter(F.col("delivered_at") < cutoff)),
        output_dir,
        "delivery_model",
    )
    scored = predict(shipped_orders.filter(F.col("shipped_at") >= cutoff), model)

    actual = F.col("actual_hours")
    metrics = scored.agg(
        F.count(actual).alias("deliveries"),
        F.avg(F.abs(F.col("predicted_hours") - actual)).alias("model_error_hours"),
        F.avg(F.abs(F.col("baseline_hours") - actual)).alias("baseline_error_hours"),
    )
    publish(metrics, output_dir, "delivery_time_quality")
    return scored.select("id", "shipped_at", "actual_hours", "predicted_hours")
