"""Append-only event store with stable sequence numbers and per-subscriber cursors."""

import uuid
from bisect import bisect_right
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.operators.feed import ARRIVAL_ORDER
from rowtide.operators.frames import create_empty_df
from rowtide.operators.timeline import Timeline
from rowtide.runtime import cached
from rowtide.sources.files import Files
from rowtide.specs import BIGINT, build_schema


class EventStore:
    """Stores events with the columns of `schema` and a gapless `seq` starting at 1.

    Each batch is a Parquet directory named after the last sequence number before it. It is
    committed with a single rename, so subscribers never see a partial batch, and a poll reads only
    the directories with new events. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self._schema = StructType([*build_schema({"seq": BIGINT}), *schema])
        self._files = Files(spark, path)

    def last_seq(self) -> int:
        return self._last_delivery()["last_seq"]

    def append(self, events: DataFrame, commit: str) -> None:
        """Append events, numbered in arrival order. Retrying the latest commit is a no-op."""
        last_batch = self._last_delivery()
        if last_batch["commit"] == commit:
            return
        staging_dir = f"{self.path}/_staging/{uuid.uuid4().hex}"
        with cached(events):
            if not (count := events.count()):
                return
            sequenced_df = Timeline(events, [], ARRIVAL_ORDER).numbered(events, "seq")
            sequenced_df.withColumn(
                "seq", F.col("seq") + last_batch["last_seq"]
            ).write.parquet(staging_dir)
        metadata = {"commit": commit, "last_seq": last_batch["last_seq"] + count}
        self._files.write_json(f"{staging_dir}/_delivery.json", metadata)
        self._files.move(staging_dir, self._folder(last_batch["last_seq"]))

    def after(self, cursor: int, up_to: int | None = None) -> DataFrame:
        """Return events with `cursor < seq <= up_to`. `up_to` defaults to the latest `seq`."""
        up_to = self.last_seq() if up_to is None else up_to
        if max(cursor, 0) >= up_to:
            return create_empty_df(self.spark, self._schema)
        starts = [start for start in self._starts() if start < up_to]
        batch_dirs = map(
            self._folder, starts[max(bisect_right(starts, cursor) - 1, 0) :]
        )
        events = self.spark.read.schema(self._schema).parquet(*batch_dirs)
        return events.filter(F.col("seq").between(cursor + 1, up_to))

    def join(self, subscriber: str) -> None:
        """Register a subscriber at the latest sequence number, unless already registered."""
        if not self._last_poll(subscriber):
            latest_seq = self.last_seq()
            self._save_poll(
                subscriber, "joined", {"cursor": latest_seq, "up_to": latest_seq}
            )

    def poll(self, subscriber: str, request: str | None = None) -> DataFrame:
        """Return the subscriber's unread events and advance its cursor to the last one.

        Polling again with the same `request` ID replays the same events, so a subscriber that
        fails during processing can retry without data loss.
        """
        last_poll = self._last_poll(subscriber)
        if last_poll is None:
            raise KeyError(f"{subscriber} has not joined")
        poll_name = f"poll-{quote(request or uuid.uuid4().hex, safe='')}"
        bounds = self._last_poll(subscriber, poll_name)
        if bounds is None:
            bounds = {"cursor": last_poll["up_to"], "up_to": self.last_seq()}
            if request or bounds["cursor"] < bounds["up_to"]:
                self._save_poll(subscriber, poll_name, bounds)
        return self.after(**bounds)

    def _folder(self, start: int) -> str:
        return f"{self.path}/after={start:019d}"

    def _starts(self) -> list[int]:
        names = self._files.names(self.path)
        return [
            int(name.partition("=")[2]) for name in names if name.startswith("after=")
        ]

    def _last_delivery(self) -> dict:
        if not (starts := self._starts()):
            return {"commit": None, "last_seq": 0}
        return self._files.read_json(f"{self._folder(starts[-1])}/_delivery.json")

    def _polls(self, subscriber: str) -> str:
        return f"{self.path}/_subscribers/named-{quote(subscriber, safe='')}"

    def _last_poll(self, subscriber: str, poll_name: str | None = None) -> dict | None:
        folder = self._polls(subscriber)
        for filename in reversed(self._files.names(folder)):
            is_match = poll_name is None or filename.partition("-")[2] == poll_name
            if is_match and (bounds := self._files.read_json(f"{folder}/{filename}")):
                return bounds
        return None

    def _save_poll(self, subscriber: str, poll_name: str, bounds: dict) -> None:
        folder = self._polls(subscriber)
        self._files.write_json(
            f"{folder}/{len(self._files.names(folder)):010d}-{poll_name}", bounds
        )
