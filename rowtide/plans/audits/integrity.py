"""Validate replicated data against the source's integrity rules. An empty result is a pass."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.money import line_cents, try_narrow_to_bigint
from rowtide.operators.checks import Check, ForeignKey, NotNull, Relationship, Unique
from rowtide.operators.frames import union_all
from rowtide.operators.timeline import build_history_timeline
from rowtide.operators.versions import cleaned_rows, current_rows, filter_row_images
from rowtide.runtime import run_concurrently
from rowtide.shop import (
    CAPTURED_TABLES,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    status_to_stage,
)
from rowtide.sources.dataset import read_raw
from rowtide.sources.saved_table import publish
from rowtide.specs import DELETE, INSERT, UPDATE, TableSpec

# The constraints that the source database enforces.
SOURCE_CONSTRAINTS = (
    NotNull("customers", "name"),
    NotNull("customers", "email"),
    Unique("customers", "email"),
    NotNull("products", "sku"),
    Unique("products", "sku"),
    NotNull("products", "name"),
    NotNull("products", "price_cents"),
    ForeignKey("orders", "customer_id", parent="customers"),
    NotNull("orders", "total_cents"),
    ForeignKey("order_items", "order_id", parent="orders"),
    ForeignKey("order_items", "product_id", parent="products"),
    NotNull("order_items", "quantity"),
    NotNull("order_items", "price_cents"),
)


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned orders that fail the relationship test because their customer is unknown."""
    log = read_raw(spark, data_dir, ORDERS)
    output_cols = ["customer_id", "status", "created_at"]
    tables = {
        "orders": cleaned_rows(log, ORDERS, output_cols).select("id", *output_cols),
        "customers": filter_row_images(read_raw(spark, data_dir, CUSTOMERS))
        .select("id")
        .distinct(),
    }
    return Relationship("orders", "customer_id", "customers").offending_rows(
        tables, outline=log
    )


def source_constraint_audit(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    rules: Sequence[Check] = SOURCE_CONSTRAINTS,
) -> DataFrame:
    """Publish the current rows that violate a source not-null, unique or foreign-key constraint."""
    logs = {spec.name: read_raw(spark, data_dir, spec) for spec in CAPTURED_TABLES}
    tables = {
        spec.name: current_rows(logs[spec.name], spec) for spec in CAPTURED_TABLES
    }

    def find_violations(rule: Check) -> DataFrame:
        return rule.offending_rows(tables, outline=logs[rule.table]).select(
            F.lit(rule.table).alias("table_name"),
            F.lit(rule.kind).alias("rule"),
            F.lit(rule.column).alias("column_name"),
            "id",
        )

    violations = run_concurrently(
        spark, (partial(find_violations, rule) for rule in rules)
    )
    return publish(union_all(violations), target, "source_constraint_audit")


def order_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current orders whose total is null or differs from the sum of their current items.

    A sum or difference that overflows a bigint is reported as null.
    """
    item_totals = (
        current_rows(read_raw(spark, data_dir, ORDER_ITEMS), ORDER_ITEMS)
        .groupBy(F.col("order_id").alias("id"))
        .agg(F.count("*").alias("item_count"), F.sum(line_cents()).alias("items_cents"))
    )
    orders = current_rows(read_raw(spark, data_dir, ORDERS), ORDERS, ["total_cents"])
    return (
        orders.select("id", "total_cents")
        .join(item_totals, "id", "left")
        .fillna(0, subset=["item_count", "items_cents"])
        .filter(~F.col("total_cents").eqNullSafe(F.col("items_cents")))
        .withColumn(
            "difference_cents",
            try_narrow_to_bigint(F.col("total_cents") - F.col("items_cents")),
        )
        .withColumn("items_cents", try_narrow_to_bigint(F.col("items_cents")))
    )


def status_flow_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find status transitions that violate the funnel's assumption of one stage forward at a time."""
    changes, timeline = build_history_timeline(
        read_raw(spark, data_dir, ORDERS), ORDERS
    )
    row_images = changes.filter(~F.col("is_deleted")).select(
        "id", "_source_lsn", "_source_ts", "status"
    )
    from_status = F.col("previous.status")
    to_status = F.col("status")
    stage_delta = status_to_stage(to_status) - status_to_stage(from_status)
    violation = (
        F.when(stage_delta.isNull(), "unknown")
        .when(stage_delta < 0, "backward")
        .when(stage_delta > 1, "skip")
    )
    return (
        timeline.with_previous(row_images, "status")
        .filter(
            F.col("previous").isNotNull()
            & ~from_status.eqNullSafe(to_status)
            & violation.isNotNull()
        )
        .select(
            "id",
            "_source_lsn",
            "_source_ts",
            from_status.alias("from_status"),
            to_status.alias("to_status"),
            violation.alias("kind"),
        )
    )


def missing_change_audit(
    spark: SparkSession, data_dir: str, specs: Sequence[TableSpec] = CAPTURED_TABLES
) -> DataFrame:
    """Detect lost changes from invalid operation sequences in each key's history.

    An update or delete of a nonexistent row implies a missing insert; an insert of an existing row
    implies a missing delete. Unlike reconciliation, this requires no data from the source.
    """
    op = F.col("_op")
    row_existed = F.col("previous.is_deleted").eqNullSafe(False)
    missing_op = F.when((op == INSERT) & row_existed, "delete").when(
        op.isin(UPDATE, DELETE) & ~row_existed, "insert"
    )

    def flag_missing_changes(spec: TableSpec) -> DataFrame:
        changes, timeline = build_history_timeline(
            read_raw(spark, data_dir, spec), spec
        )
        return timeline.with_previous(changes, "is_deleted").select(
            F.lit(spec.raw_name).alias("raw_table"),
            *spec.keys,
            missing_op.alias("missing"),
            F.col("previous._source_lsn").alias("after_lsn"),
            F.col("_source_lsn").alias("before_lsn"),
        )

    return union_all(map(flag_missing_changes, specs)).filter(
        F.col("missing").isNotNull()
    )
