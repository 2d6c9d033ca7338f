"""Row history: SCD Type 2 dimensions and field-level audit trails."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.structs import named_struct
from rowtide.functions.times import format_timestamp
from rowtide.operators.timeline import build_history_timeline, build_validity_intervals
from rowtide.shop import CUSTOMERS, ORDER_FACT_COLUMNS, ORDERS
from rowtide.sources.dataset import read_raw
from rowtide.sources.saved_table import publish
from rowtide.specs import TIMESTAMP, TableSpec


def build_scd2_dimension(
    log: DataFrame, spec: TableSpec, tracked: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 dimension with one row per interval of unchanged `tracked` values.

    LSN intervals never overlap. Timestamps are copied as is, even if they are not monotonic.
    """
    changes, timeline = build_history_timeline(log, spec)
    projected = changes.select(
        *spec.keys, "_source_lsn", "_source_ts", "is_deleted", *tracked
    )
    ended_by = F.col("ended_by")
    return build_validity_intervals(projected, timeline, tracked).select(
        *spec.keys,
        "version",
        *tracked,
        F.col("_source_lsn").alias("from_lsn"),
        ended_by["_source_lsn"].alias("to_lsn"),
        F.col("_source_ts").alias("valid_from"),
        ended_by["_source_ts"].alias("valid_to"),
        ended_by.isNull().alias("is_current"),
    )


def extract_field_changes(
    log: DataFrame, spec: TableSpec, tracked: Sequence[str]
) -> DataFrame:
    """Return one row per change and tracked column that differs from the previous row image.

    Old and new values are formatted as strings.
    """

    def format_value(name: str, value: Column) -> Column:
        return (
            format_timestamp(value)
            if spec.columns[name] == TIMESTAMP
            else value.cast("string")
        )

    changes, timeline = build_history_timeline(log, spec)
    previous = F.col("previous")
    field_diffs = (
        F.when(
            ~previous[name].eqNullSafe(F.col(name)),
            named_struct(
                column_name=F.lit(name),
                old_value=format_value(name, previous[name]),
                new_value=format_value(name, F.col(name)),
            ),
        )
        for name in tracked
    )
    return (
        timeline.with_previous(changes, "is_deleted", *tracked)
        .filter(~F.col("is_deleted") & ~previous["is_deleted"])
        .select(
            *spec.keys, "_source_lsn", F.inline(F.array(*field_diffs)), "_source_ts"
        )
        .filter(F.col("column_name").isNotNull())
    )


def customer_history(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tracked: Sequence[str] = ("name", "email", "city"),
) -> DataFrame:
    """Publish every version of each customer with its validity interval."""
    versions = build_scd2_dimension(
        read_raw(spark, data_dir, CUSTOMERS), CUSTOMERS, tracked
    )
    return publish(versions, target, "customer_history")


def order_field_changes(
    spark: SparkSession, data_dir: str, tracked: Sequence[str] = ORDER_FACT_COLUMNS
) -> DataFrame:
    """Return the order audit trail: each changed field, its commit time, and old and new values."""
    return extract_field_changes(read_raw(spark, data_dir, ORDERS), ORDERS, tracked)
