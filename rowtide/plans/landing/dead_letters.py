"""Quarantine rejected messages in the dead-letter log and redrive them once they can be decoded."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators import decode
from rowtide.operators.frames import union_all
from rowtide.runtime import cached, resolve_output_folder
from rowtide.shop import CAPTURED_TABLES, REFUNDS, TOPIC_PREFIX
from rowtide.sources.dataset import MESSAGE_COLUMNS, read_payloads
from rowtide.sources.day_log import (
    DatePartitionedLog,
    open_dead_letter_log,
    open_raw_log,
)
from rowtide.specs import TableSpec

_MESSAGE_ID_COLUMNS = ["msg_partition", "msg_offset"]


def quarantine(
    messages: DataFrame, specs: Sequence[TableSpec], lake_dir: str
) -> DatePartitionedLog:
    """Append rejected `messages` to the dead-letter log, skipping any it already contains."""
    log = open_dead_letter_log(messages.sparkSession, lake_dir)
    log.finish_rewrite()
    rejected = decode.dead_letters(decode.classify_messages(messages, specs))
    if any(log.commits()):
        rejected = rejected.join(log.read(), ["topic", *_MESSAGE_ID_COLUMNS], "anti")
    log.append(rejected, commit=f"quarantine-{uuid.uuid4().hex}")
    return log


def redrive(spark: SparkSession, lake_dir: str, spec: TableSpec) -> DataFrame:
    """Reprocess the dead letters for `spec`'s topic after adding or correcting its table spec.

    Messages that now decode move to the raw log, tombstones are dropped, and the rest remain in
    the dead-letter log with an updated reason. Redriven rows store their partition and offset, so
    retrying after a failure between the two writes creates no duplicates. Returns the raw table
    with those two columns.
    """
    dlq = open_dead_letter_log(spark, lake_dir)
    log = open_raw_log(spark, lake_dir, spec)
    dlq.finish_rewrite()
    log.finish_rewrite()
    log.widen({name: MESSAGE_COLUMNS[name] for name in _MESSAGE_ID_COLUMNS})

    dlq_df, day = dlq.read(), F.col(dlq.day_column)
    # A validation run and the ingestion job may both have stored the same message.
    topic_df = decode.filter_captured_tables(dlq_df, [spec]).dropDuplicates(
        _MESSAGE_ID_COLUMNS
    )
    topic_df = topic_df.withColumnRenamed("reason", "old_reason")
    with cached(decode.classify_messages(topic_df, [spec])) as retried:
        days = dlq.days_of(
            retried.filter(~F.col("reason").eqNullSafe(F.col("old_reason")))
        )
        if days:
            new_rows = decode.raw_rows(retried, spec, *_MESSAGE_ID_COLUMNS).join(
                log.read(), _MESSAGE_ID_COLUMNS, "anti"
            )
            log.append(new_rows, commit=f"redrive-{uuid.uuid4().hex}")
            remaining = [
                dlq_df.filter(F.col("topic") != spec.topic),
                decode.dead_letters(retried),
            ]
            dlq.rewrite_days(days, union_all(remaining).filter(day.isin(days)))
    return log.read().select(*_MESSAGE_ID_COLUMNS, *spec.raw_schema.names)


def dead_letter_messages(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    specs: Sequence[TableSpec] = CAPTURED_TABLES,
) -> DataFrame:
    """Validate the broker log without ingesting it and save rejected messages with a reason."""
    messages = decode.filter_by_topic_prefix(
        read_payloads(spark, data_dir), TOPIC_PREFIX
    )
    dlq_df = quarantine(messages, specs, resolve_output_folder(spark, target)).read()
    return dlq_df.select(
        "topic", *_MESSAGE_ID_COLUMNS, "msg_key", "msg_value", "reason"
    )


def redrive_dead_letters(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    spec: TableSpec = REFUNDS,
) -> DataFrame:
    """Start capturing another table (refunds by default) and redrive its dead letters.

    If the target has no dead letters yet, they are first collected from the broker log.
    """
    lake_dir = resolve_output_folder(spark, target)
    if not any(open_dead_letter_log(spark, lake_dir).commits()):
        dead_letter_messages(spark, data_dir, lake_dir)
    return redrive(spark, lake_dir, spec)
