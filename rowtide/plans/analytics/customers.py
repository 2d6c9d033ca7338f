"""Customer analytics: cohort retention, rolling buyer counts and account linking."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.functions.money import sum_or_zero
from rowtide.functions.sketches import distinct_sketch
from rowtide.functions.text import normalize_text
from rowtide.operators.components import connected_components
from rowtide.operators.skew import find_hot_keys, lookup_join
from rowtide.operators.versions import cleaned_rows, current_rows, filter_row_images
from rowtide.runtime import materialize
from rowtide.shop import CUSTOMERS, ORDER_FACT_COLUMNS, ORDERS
from rowtide.sources.dataset import read_raw
from rowtide.sources.saved_table import publish


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts, by month of first order."""
    month, cohort = F.col("month"), F.col("cohort")
    months_since = (
        (F.year(month) - F.year(cohort)) * 12 + F.month(month) - F.month(cohort)
    )
    # In both windows, each partition has at most one row per calendar month.
    cohort_window = Window.partitionBy("cohort").orderBy("months_since")
    cohort_size = F.first("customers").over(cohort_window)
    return (
        current_rows(read_raw(spark, data_dir, ORDERS), ORDERS, ORDER_FACT_COLUMNS)
        .dropna(subset=["customer_id", "created_at"])
        .groupBy(
            "customer_id",
            F.trunc(F.col("created_at").cast("date"), "month").alias("month"),
        )
        .agg(F.count("*").alias("orders"), F.sum("total_cents").alias("cents"))
        .withColumn("cohort", F.min(month).over(Window.partitionBy("customer_id")))
        .groupBy("cohort", months_since.alias("months_since"))
        .agg(
            F.count("*").alias("customers"),
            F.sum("orders").alias("orders"),
            sum_or_zero("cents").alias("revenue_cents"),
        )
        .withColumn("retention", F.col("customers") / cohort_size)
        .withColumn(
            "cents_per_customer",
            F.sum("revenue_cents").over(cohort_window) / cohort_size,
        )
    )


def approx_buying_customers(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    window_days: Sequence[int] = (1, 7, 30),
) -> DataFrame:
    """Estimate distinct buyers over rolling windows ending on each day.

    Publishes one small HyperLogLog sketch per day and merges the sketches for each window.
    """
    sketches = (
        cleaned_rows(read_raw(spark, data_dir, ORDERS), ORDERS, ORDER_FACT_COLUMNS)
        .filter(F.col("created_at").isNotNull())
        .groupBy(F.col("created_at").cast("date").alias("date"))
        .agg(
            F.count("*").alias("orders"),
            distinct_sketch(F.col("customer_id")).alias("buyers"),
        )
    )
    return estimate_rolling_buyers(
        publish(sketches, target, "daily_buyer_sketches"), window_days
    )


def estimate_rolling_buyers(
    sketches: DataFrame, window_days: Sequence[int]
) -> DataFrame:
    """Estimate `buyers_Nd` for each window of N calendar days from daily `buyers` sketches."""
    age = F.col("age")
    estimates = (
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age < days, F.col("buyers")))
        ).alias(f"buyers_{days}d")
        for days in window_days
    )
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .groupBy(F.date_add("date", age).alias("date"))
        .agg(F.max(F.when(age == 0, F.col("orders"))).alias("orders"), *estimates)
        .filter(F.col("orders").isNotNull())
    )


def linked_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are transitively linked by current or past email addresses.

    Matching ignores surrounding spaces and ASCII case. `group_id` is the group's lowest account id.
    """
    row_images = filter_row_images(read_raw(spark, data_dir, CUSTOMERS)).filter(
        F.col("id").isNotNull()
    )
    email = normalize_text(F.col("email")).alias("address")
    account_emails = row_images.select(email, F.col("id").alias("a")).dropna()

    # Link each account only to the lowest id sharing its email, rather than to every other account.
    min_account_ids = account_emails.groupBy("address").agg(F.min("a").alias("b"))
    hot_emails = find_hot_keys(account_emails, ["address"])
    edges = lookup_join(
        account_emails.distinct(), min_account_ids, ["address"], "inner", hot_emails
    )
    members = materialize(connected_components(edges), "linked-accounts")

    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    hot_components = find_hot_keys(members, ["component"])
    linked_accounts = lookup_join(
        members, groups, ["component"], "inner", hot_components
    )
    return (
        row_images.select("id")
        .distinct()
        .join(linked_accounts.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "id",
            F.coalesce("group_id", "id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )
