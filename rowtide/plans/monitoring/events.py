"""Queries over the broker log for the monitor's event views."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.times import EPOCH, timestamp_literal
from rowtide.operators import feed
from rowtide.operators.decode import filter_by_topic_prefix
from rowtide.operators.frames import explode_matching_labels
from rowtide.operators.ranking import top_n
from rowtide.shop import TOPIC_PREFIX
from rowtide.sources.dataset import read_messages, read_payloads

FILTERS = (feed.ALL_OPERATIONS, "INSERT", "UPDATE", "DELETE")

_DISPLAY_COLUMNS = (
    "topic",
    "msg_partition",
    "msg_offset",
    "table_name",
    "op",
    "received_ms",
    "latency_ms",
)


def read_events(spark: SparkSession, data_dir: str, topic_prefix: str) -> DataFrame:
    """Read all events from the broker log for topics matching `topic_prefix`."""
    return feed.parse_feed_events(
        filter_by_topic_prefix(read_payloads(spark, data_dir), topic_prefix)
    )


def recent_events(spark: SparkSession, data_dir: str, count: int = 50) -> DataFrame:
    """Return the most recently received events with their payloads, newest first.

    Nearly every message is an event, so only the tail of the log is parsed. Falls back to a full
    scan if the tail contains fewer than `count` events.
    """
    messages = filter_by_topic_prefix(read_messages(spark, data_dir), TOPIC_PREFIX)
    recent_timestamps = (
        messages.select("msg_ts").orderBy(F.desc("msg_ts")).limit(10 * count)
    )
    cutoff_ts = recent_timestamps.agg(F.min("msg_ts")).first()[0] or EPOCH
    events = feed.parse_feed_events(
        messages.filter(F.col("msg_ts") >= timestamp_literal(cutoff_ts))
    )
    if events.count() < count:
        events = read_events(spark, data_dir, TOPIC_PREFIX)
    latest_events = top_n(events, count, *map(F.desc, feed.ARRIVAL_ORDER))
    return feed.with_event_data(latest_events).select(
        "position", *_DISPLAY_COLUMNS, "data"
    )


def events_by_operation(
    spark: SparkSession, data_dir: str, filters: Sequence[str] = FILTERS
) -> DataFrame:
    """Count events per operation filter, table and label. Snapshots do not count as inserts."""
    op = F.col("op")
    op_counts = (
        read_events(spark, data_dir, TOPIC_PREFIX)
        .groupBy("table_name", "op")
        .agg(F.count("*").alias("events"), F.max("msg_ts").alias("received"))
    )
    filter_conditions = {
        name: feed.matches_operation_filter(op, name) for name in filters
    }
    return (
        explode_matching_labels(op_counts, "filter_name", filter_conditions)
        .groupBy("filter_name", "table_name", feed.operation_label(op).alias("label"))
        .agg(
            F.sum("events").alias("event_count"),
            F.max("received").alias("last_received"),
        )
    )
