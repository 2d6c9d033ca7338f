"""Serve the event feed from an event store, so each message is parsed and sequenced only once."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.defaults import DELIVERY_STARTS
from rowtide.functions.times import timestamp_literal
from rowtide.operators.feed import parse_feed_events, with_event_data
from rowtide.operators.frames import union_all
from rowtide.runtime import resolve_output_folder
from rowtide.sources.broker import ONE_BATCH, split_by_arrival_time, read_message_stream
from rowtide.sources.event_store import EventStore
from rowtide.streaming.runner import checkpoint_path, for_each_batch

SUBSCRIBED_AT = datetime(2025, 5, 5)

_STORED_COLUMNS = (
    *("msg_ts", "topic", "msg_partition", "msg_offset"),
    *("table_name", "op", "source_ts_ms", "received_ms", "latency_ms"),
)


@dataclass(frozen=True)
class Subscriber:
    """A subscriber's join and poll schedule, by delivery number (0 means before the first)."""

    name: str
    joins_after: int
    polls_after: tuple[int, ...]


SUBSCRIBERS = (Subscriber("early", 0, (1, 3, 4)), Subscriber("late", 2, (3, 4)))


def deliver_events(events: DataFrame, store: EventStore, job_name: str) -> None:
    """Append all events since the last checkpoint of `job_name` to the store as one delivery."""
    for_each_batch(
        events, store.append, checkpoint_path(store.path, job_name), ONE_BATCH
    )


def events_since_cursor(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cursor: int | None = None,
    subscribed_at: datetime = SUBSCRIBED_AT,
) -> DataFrame:
    """Return events after a subscriber's cursor, with gapless sequence numbers in arrival order.

    `cursor` is the last `seq` the subscriber has seen and defaults to that of the last event before
    `subscribed_at`. Events are persisted under `target`, so later calls parse only new messages,
    continue the existing sequence and read only the deliveries after the cursor.
    """
    events = parse_feed_events(read_message_stream(spark, data_dir, ONE_BATCH)).select(
        *_STORED_COLUMNS
    )
    store = EventStore(
        spark, f"{resolve_output_folder(spark, target)}/event_index", events.schema
    )
    deliver_events(events, store, "broker")
    if cursor is None:
        earlier_events = store.after(0).filter(
            F.col("msg_ts") < timestamp_literal(subscribed_at)
        )
        cursor = earlier_events.agg(F.max("seq")).first()[0] or 0
    return store.after(cursor).drop("msg_ts", "source_ts_ms")


def stored_feed_subscribers(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    split_times: Sequence[datetime] = DELIVERY_STARTS,
    subscribers: Sequence[Subscriber] = SUBSCRIBERS,
) -> DataFrame:
    """Store the broker log one delivery at a time and return each subscriber's poll results.

    `split_times` divides the log by arrival time. A rerun resumes and returns the same results.
    """
    events = with_event_data(
        parse_feed_events(read_message_stream(spark, data_dir, ONE_BATCH))
    )
    events = events.select(*_STORED_COLUMNS, "data")
    store = EventStore(
        spark, f"{resolve_output_folder(spark, target)}/event_store", events.schema
    )
    poll_results = []

    def serve_subscribers(delivery_number: int) -> None:
        for subscriber in subscribers:
            if subscriber.joins_after == delivery_number:
                store.join(subscriber.name)
            if delivery_number in subscriber.polls_after:
                polled_df = store.poll(
                    subscriber.name, request=f"after-{delivery_number}"
                ).drop("msg_ts")
                subscriber_col = F.lit(subscriber.name)
                delivery_col = F.lit(delivery_number)
                labelled_df = polled_df.select(
                    subscriber_col.alias("subscriber"),
                    delivery_col.alias("after_delivery"),
                    "*",
                )
                poll_results.append(labelled_df)

    serve_subscribers(0)
    for delivery_number, delivery in enumerate(
        split_by_arrival_time(events, split_times), start=1
    ):
        deliver_events(delivery, store, f"delivery-{delivery_number}")
        serve_subscribers(delivery_number)
    return union_all(poll_results)
