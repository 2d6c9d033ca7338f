"""Monitoring streams. They read the broker independently, so they work while ingestion is down.

The aggregations have no watermark, so late events are never dropped. State stays small because it
grows with elapsed time (a few rows per table per hour) rather than with event volume.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.functions.times import epoch_millis, millis_between
from rowtide.operators.feed import ARRIVAL_ORDER, parse_feed_events, with_event_data
from rowtide.operators.frames import create_empty_df
from rowtide.plans.monitoring.health import ERROR_AFTER, WARN_AFTER
from rowtide.runtime import resolve_output_folder
from rowtide.sources.broker import StreamOptions, read_message_stream
from rowtide.sources.keyed_table import KeyedTable
from rowtide.sources.saved_table import SavedTable
from rowtide.streaming.runner import append_to_files, checkpoint_path, for_each_batch

# A change should reach the broker within ten seconds of its commit.
LATENCY_TARGET_MS = 10_000


def event_feed_stream(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    options: StreamOptions = StreamOptions(),
    from_newest: bool = False,
) -> DataFrame:
    """Append every event, with its latency and schemaless payload, to the feed as it arrives.

    With `from_newest`, skip the messages that already exist when the stream first starts.
    """
    folder = resolve_output_folder(spark, target)
    start_checkpoint = (
        checkpoint_path(folder, "event_feed_start") if from_newest else None
    )
    events = with_event_data(
        parse_feed_events(
            read_message_stream(spark, data_dir, options, start_checkpoint)
        )
    )
    feed = events.select(
        "topic",
        "msg_partition",
        "msg_offset",
        "table_name",
        "op",
        "source_ts_ms",
        "received_ms",
        "latency_ms",
        "data_members",
        "data",
    )
    return append_to_files(
        feed, f"{folder}/event_feed", checkpoint_path(folder, "event_feed"), options
    )


def event_counters_stream(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain the event count, running total and latest latency for each arrival date."""
    daily_stats = (
        parse_feed_events(read_message_stream(spark, data_dir, options))
        .select(
            F.col("msg_ts").cast("date").alias("day"),
            F.struct(*ARRIVAL_ORDER, "received_ms", "latency_ms").alias("event"),
        )
        .groupBy("day")
        .agg(F.count("*").alias("events_today"), F.max("event").alias("last"))
    )

    def compute_counters(daily_df: DataFrame) -> DataFrame:
        return daily_df.select(
            "day",
            "events_today",
            F.sum("events_today").over(Window.orderBy("day")).alias("events_total"),
            F.col("last.received_ms").alias("last_event_ms"),
            F.col("last.latency_ms").alias("last_latency_ms"),
        )

    return _publish_each_batch(
        daily_stats,
        compute_counters,
        resolve_output_folder(spark, target),
        "event_counters",
        options,
    )


def stream_capture_silences(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    options: StreamOptions = StreamOptions(),
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Track gaps longer than `warn_after` between consecutive messages on each topic.

    Messages are grouped into time buckets of length `warn_after`. A longer gap cannot fit inside
    one bucket, so the state needs only each bucket's first and last arrival time. Late messages
    simply update those bounds.
    """
    time_bucket = F.floor(
        epoch_millis(F.col("msg_ts")) / (warn_after // timedelta(milliseconds=1))
    )
    activity = (
        read_message_stream(spark, data_dir, options, for_parsing=False)
        .groupBy("topic", time_bucket.alias("slot"))
        .agg(F.min("msg_ts").alias("first"), F.max("msg_ts").alias("last"))
    )

    def detect_gaps(buckets_df: DataFrame) -> DataFrame:
        start = F.col("silent_from")
        end = F.col("silent_until")
        gaps = buckets_df.select(
            "topic",
            F.lag("last")
            .over(Window.partitionBy("topic").orderBy("slot"))
            .alias("silent_from"),
            F.col("first").alias("silent_until"),
        )
        return gaps.filter(end - start > warn_after).withColumns(
            {
                "silent_ms": millis_between(start, end),
                "status": F.when(end - start > error_after, "error").otherwise("warn"),
            }
        )

    return _publish_each_batch(
        activity, detect_gaps, resolve_output_folder(spark, target), "silences", options
    )


def _publish_each_batch(
    agg_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    folder: str,
    name: str,
    options: StreamOptions,
) -> DataFrame:
    """Apply `transform` to a small streaming aggregate and overwrite table `name` on each batch."""
    spark = agg_df.sparkSession
    table = SavedTable(spark, f"{folder}/{name}")

    def overwrite_table(state_df: DataFrame, _commit_id: str) -> None:
        table.replace(transform(state_df))

    for_each_batch(
        agg_df, overwrite_table, checkpoint_path(folder, name), options, "complete"
    )
    return (
        table.read()
        if table.exists()
        else transform(create_empty_df(spark, agg_df.schema))
    )


def stream_latency_windows(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    options: StreamOptions = StreamOptions(),
    window: str = "10 minutes",
    slide: str = "5 minutes",
) -> DataFrame:
    """Track each table's throughput and commit-to-arrival latency over sliding windows."""
    window_stats = (
        parse_feed_events(read_message_stream(spark, data_dir, options))
        .groupBy(
            "table_name",
            F.window("msg_ts", window, slide)["start"].alias("window_start"),
        )
        .agg(
            F.count("*").alias("event_count"),
            F.avg("latency_ms").alias("avg_latency_ms"),
            F.max("latency_ms").alias("max_latency_ms"),
            F.count_if(F.col("latency_ms") > LATENCY_TARGET_MS).alias("slow_events"),
        )
    )
    folder = resolve_output_folder(spark, target)
    table = KeyedTable(
        spark, f"{folder}/latency_windows", ["window_start", "table_name"]
    )

    # Ignore the commit ID: a retried batch must run in full for Spark to save its state, and
    # upserting the same windows is idempotent.
    def upsert_batch(batch_df: DataFrame, _commit_id: str) -> None:
        table.upsert(batch_df)

    for_each_batch(
        window_stats,
        upsert_batch,
        checkpoint_path(folder, "latency_windows"),
        options,
        "update",
    )
    return (
        table.read() if table.exists() else create_empty_df(spark, window_stats.schema)
    )
