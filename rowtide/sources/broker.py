"""Read the stream of change messages from Kafka or from a folder of Parquet files."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.times import from_epoch_micros, timestamp_literal
from rowtide.operators.decode import filter_by_topic_prefix
from rowtide.shop import TOPIC_PREFIX
from rowtide.sources.dataset import (
    MESSAGE_COLUMNS,
    MESSAGES,
    read_messages,
    repartition_for_parsing,
    table_path,
)
from rowtide.sources.files import Files
from rowtide.sources.saved_table import SavedTable
from rowtide.specs import build_schema


@dataclass(frozen=True)
class StreamOptions:
    """Source, trigger and rate limit options for a streaming job.

    By default the job processes the available messages and returns. If `continuous`, it runs until
    stopped and triggers every `flush_seconds`. A backlog is always split into bounded micro-batches.
    """

    continuous: bool = False
    flush_seconds: int = 30
    topic_prefix: str = TOPIC_PREFIX
    kafka_servers: str | None = None
    messages_per_batch: int = 100_000_000
    bytes_per_batch: int = 16 * 2**30
    files_per_batch: int | None = None


# Reads all available messages in one micro-batch, for jobs that process a delivery as a unit.
ONE_BATCH = StreamOptions(messages_per_batch=2**62, bytes_per_batch=2**62)


def read_message_stream(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = StreamOptions(),
    start_offsets_path: str | None = None,
    for_parsing: bool = True,
    table: str = MESSAGES,
) -> DataFrame:
    """Stream messages from the subscribed topics, including topics created later.

    By default the stream starts at the earliest message. If `start_offsets_path`, a folder for
    persisting the starting offsets, is given, it skips the messages that exist on its first run.
    Jobs that do not parse message values should disable `for_parsing`; see `repartition_for_parsing`.
    """
    if options.kafka_servers:
        reader = spark.readStream.format("kafka")
        settings = kafka_settings(options, from_newest=start_offsets_path is not None)
        # Split a hot Kafka partition across several tasks.
        reader = reader.option("minPartitions", spark.sparkContext.defaultParallelism)
        return from_kafka_records(reader.options(**settings).load())

    path = table_path(data_dir, table)
    messages = filter_by_topic_prefix(
        _read_file_stream(spark, path, options), options.topic_prefix
    )
    if for_parsing:
        messages = repartition_for_parsing(messages, Files(spark, path).size(path))
    if start_offsets_path is None:
        return messages
    start_offsets = SavedTable(spark, start_offsets_path)
    if not start_offsets.exists():
        by_partition = read_messages(spark, data_dir, table).groupBy(
            "topic", "msg_partition"
        )
        start_offsets.replace(by_partition.agg(F.max("msg_offset").alias("_seen")))
    return (
        messages.join(start_offsets.read(), ["topic", "msg_partition"], "left")
        .filter(F.col("_seen").isNull() | (F.col("msg_offset") > F.col("_seen")))
        .select(*MESSAGE_COLUMNS)
    )


def split_by_arrival_time(
    messages: DataFrame, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Split messages by `msg_ts` into `len(cutoffs) + 1` intervals, each inclusive of its start."""
    cutoff_conditions = (
        F.col("msg_ts") >= timestamp_literal(cutoff) for cutoff in sorted(cutoffs)
    )
    bounds = [F.lit(True), *cutoff_conditions, F.lit(False)]
    return [
        messages.filter(reached_start & ~reached_end)
        for reached_start, reached_end in pairwise(bounds)
    ]


def _read_file_stream(
    spark: SparkSession, path: str, options: StreamOptions
) -> DataFrame:
    reader = spark.readStream.schema(build_schema(MESSAGE_COLUMNS))
    if options.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", options.files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", options.bytes_per_batch)
    # The file source only accepts a folder or a glob, so express a single file's path as a glob.
    pattern = f"{path[:-1]}[{path[-1]}]" if Files(spark, path).is_file(path) else path
    return reader.parquet(pattern).select(*MESSAGE_COLUMNS)


def kafka_settings(options: StreamOptions, from_newest: bool) -> dict[str, str]:
    """Build the options for Spark's Kafka source."""
    return {
        "kafka.bootstrap.servers": options.kafka_servers,
        "subscribePattern": re.escape(options.topic_prefix) + ".*",
        "startingOffsets": "latest" if from_newest else "earliest",
        "maxOffsetsPerTrigger": str(options.messages_per_batch),
    }


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the message schema."""
    return records.select(
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        "topic",
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        from_epoch_micros(F.unix_micros("timestamp")).alias("msg_ts"),
    )
