"""Event feed for the monitor. Every JSON object in the stream is an event, regardless of table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.json_members import members_of, build_json_object
from rowtide.functions.times import epoch_millis
from rowtide.operators.decode import read_member
from rowtide.operators.payloads import Payloads
from rowtide.specs import DELETE, INSERT, SNAPSHOT, UPDATE

ARRIVAL_ORDER = ("msg_ts", "topic", "msg_partition", "msg_offset")

# The monitor's display label for each operation code.
OPERATION_LABELS = {
    INSERT: "INSERT",
    SNAPSHOT: "SNAPSHOT",
    UPDATE: "UPDATE",
    DELETE: "DELETE",
}
ALL_OPERATIONS = "ALL"


def parse_feed_events(messages_df: DataFrame) -> DataFrame:
    """Parse messages into events with their table, operation and commit-to-arrival latency.

    Only the commit timestamp is validated. Tombstones and malformed messages are dropped.
    """
    payloads = Payloads(messages_df, tokens=["__op"], integers=["__source_ts_ms"])
    is_ts_valid_or_missing = F.col("source_ts_ms").isNotNull() | ~payloads.has(
        "__source_ts_ms"
    )
    return (
        payloads.messages_with(
            op=read_member(payloads, "__op", "string"),
            source_ts_ms=read_member(payloads, "__source_ts_ms", "epoch_millis"),
            is_event=payloads.is_object() & is_ts_valid_or_missing,
        )
        .filter("is_event")
        .drop("is_event")
        .withColumn("table_name", F.substring_index("topic", ".", -1))
        .withColumn("received_ms", epoch_millis(F.col("msg_ts")))
        .withColumn("latency_ms", F.col("received_ms") - F.col("source_ts_ms"))
    )


def with_event_data(events_df: DataFrame) -> DataFrame:
    """Add `data`, the JSON payload without `__` metadata, and `data_members`, its field count.

    This parses the payload a second time, so reports filter the events first.
    """
    data_members = F.filter(
        members_of(F.col("msg_value").cast("string")),
        lambda member: ~member["name"].startswith("__"),
    )
    return (
        events_df.withColumn("_pairs", data_members["pair"])
        .withColumns(
            {
                "data_members": F.size("_pairs"),
                "data": build_json_object(F.col("_pairs")),
            }
        )
        .drop("_pairs")
    )


def operation_label(op: Column) -> Column:
    """Return the display label for an operation code. Unknown codes are returned unchanged."""
    return F.coalesce(
        *(F.when(op == code, label) for code, label in OPERATION_LABELS.items()), op
    )


def matches_operation_filter(op: Column, filter_name: str) -> Column:
    """Return whether an operation code matches the monitor's filter: "ALL" or a display label."""
    if filter_name == ALL_OPERATIONS:
        return F.lit(True)
    codes_by_label = {label: code for code, label in OPERATION_LABELS.items()}
    return op.eqNullSafe(codes_by_label[filter_name])
