"""CDC health metrics: ingestion lag, source freshness, backlog and storage activity."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.defaults import BROKER_AS_OF, LANDED_AS_OF
from rowtide.functions.money import sum_or_zero
from rowtide.functions.times import millis_between, timestamp_literal
from rowtide.operators import decode
from rowtide.operators.frames import create_labels_df, union_all
from rowtide.plans.monitoring.events import read_events
from rowtide.runtime import materialize
from rowtide.shop import CAPTURED_TABLES, ORDERS, TOPIC_PREFIX
from rowtide.sources.dataset import (
    read_change_metadata,
    read_commits,
    read_payloads,
    read_raw,
)

# Freshness thresholds: how long a table may go without a change before a warning or an error.
WARN_AFTER = timedelta(hours=1)
ERROR_AFTER = timedelta(hours=6)


def _read_raw_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_names = [spec.raw_name for spec in CAPTURED_TABLES]
    return read_commits(spark, data_dir).filter(F.col("table_name").isin(raw_names))


def ingest_health_stats(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = BROKER_AS_OF,
    broker_dir: str | None = None,
) -> DataFrame:
    """Return one row with order ingestion lag, today's and total events, and raw-table commits.

    Lag is the age of the latest ingested source commit, so it also grows while the source is idle.
    For a lake written by the ingestion job, set `broker_dir` to the broker message directory.
    """
    is_today = F.col("msg_ts").cast("date") == timestamp_literal(as_of).cast("date")
    lag = millis_between(F.max("_source_ts"), timestamp_literal(as_of))
    metrics = union_all(
        [
            read_raw(spark, data_dir, ORDERS).agg(lag.alias("end_to_end_latency_ms")),
            read_events(spark, broker_dir or data_dir, TOPIC_PREFIX).agg(
                F.count_if(is_today).alias("events_today"),
                F.count("*").alias("events_total"),
            ),
            _read_raw_commits(spark, data_dir).agg(
                F.count("*").alias("snapshot_count")
            ),
        ]
    )
    return metrics.agg(*(F.max(name).alias(name) for name in metrics.columns))


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = LANDED_AS_OF,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Classify the age of each raw table's latest change as pass, warn or error.

    Empty tables are reported as errors.
    """
    age = F.col("age_ms")
    millisecond = timedelta(milliseconds=1)
    status = (
        F.when(age.isNull() | (age > error_after // millisecond), "error")
        .when(age > warn_after // millisecond, "warn")
        .otherwise("pass")
    )
    tables = create_labels_df(
        spark, ({"raw_table": spec.raw_name} for spec in CAPTURED_TABLES)
    )
    return (
        union_all([tables, read_change_metadata(spark, data_dir, CAPTURED_TABLES)])
        .groupBy("raw_table")
        .agg(F.max("_source_ts").alias("max_source_ts"))
        .withColumn(
            "age_ms", millis_between(F.col("max_source_ts"), timestamp_literal(as_of))
        )
        .withColumn("status", status)
    )


def commit_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize commits and append volume per raw table and day, to detect small-file buildup."""
    is_append = F.col("commit_kind") == "append"

    def get_append_metric(field: str) -> Column:
        return F.when(is_append, F.col("summary")[field])

    added_files = get_append_metric("added_files")
    added_bytes = get_append_metric("added_bytes")
    append_fields = ["added_records", "added_files", "added_bytes"]
    bytes_per_file = F.try_divide(
        F.sum(F.when(added_files.isNotNull(), added_bytes)),
        F.sum(F.when(added_bytes.isNotNull(), added_files)),
    )
    daily_stats = (
        _read_raw_commits(spark, data_dir)
        .groupBy("table_name", F.col("committed_at").cast("date").alias("day"))
        .agg(
            F.count("*").alias("commits"),
            F.count_if(is_append).alias("appends"),
            *(
                sum_or_zero(get_append_metric(field)).alias(field)
                for field in append_fields
            ),
            bytes_per_file.alias("bytes_per_file"),
        )
    )
    cumulative_commits = F.sum("commits").over(
        Window.partitionBy("table_name").orderBy("day")
    )
    return daily_stats.withColumn("commits_to_date", cumulative_commits).select(
        "table_name",
        "day",
        "commits",
        "commits_to_date",
        "appends",
        *append_fields,
        "bytes_per_file",
    )


def message_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted, skipped and rejected messages per subscribed topic and day."""
    messages = decode.filter_by_topic_prefix(
        read_payloads(spark, data_dir), TOPIC_PREFIX
    )
    reason = F.col("reason")
    is_tombstone = F.col("msg_value").isNull()
    reasons = (decode.UNMAPPED_TOPIC, decode.BAD_JSON, decode.BAD_FIELD)
    return (
        decode.classify_messages(messages, CAPTURED_TABLES)
        .groupBy("topic", F.col("msg_ts").cast("date").alias("day"))
        .agg(
            F.count("*").alias("messages"),
            F.count_if(reason.isNull() & ~is_tombstone).alias("accepted"),
            F.count_if(reason.isNull() & is_tombstone).alias("tombstones"),
            *(F.count_if(reason == name).alias(name) for name in reasons),
        )
    )


def unlanded_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ingestion backlog per broker partition: changes not yet in the raw tables.

    Changes are matched on id and LSN; a change missing either is always counted as `waiting`.
    """
    join_keys = ["topic", "id", "_source_lsn"]
    classified = decode.classify_messages(
        decode.filter_captured_tables(read_payloads(spark, data_dir), CAPTURED_TABLES),
        CAPTURED_TABLES,
    )
    broker_changes = materialize(
        decode.to_multi_table_rows(
            classified,
            CAPTURED_TABLES,
            "topic",
            "msg_partition",
            "msg_offset",
            "msg_ts",
        )
        .groupBy(*join_keys, "msg_partition")
        .agg(
            F.count("*").alias("copies"),
            F.min("msg_offset").alias("msg_offset"),
            F.min("msg_ts").alias("msg_ts"),
        ),
        "broker-changes",
    )
    # The broker retains days of data and the raw logs years, so skip rows below its minimum LSN.
    min_broker_lsn = broker_changes.agg(F.min("_source_lsn")).first()[0]
    landed = union_all(
        read_raw(spark, data_dir, spec)
        .withColumn("topic", F.lit(spec.topic))
        .select(*join_keys)
        for spec in CAPTURED_TABLES
    )
    landed = landed.filter(F.col("_source_lsn") >= F.lit(min_broker_lsn)).distinct()

    has_id_and_lsn = F.col("id").isNotNull() & F.col("_source_lsn").isNotNull()
    joined = broker_changes.filter(has_id_and_lsn).join(
        landed.withColumn("found", F.lit(True)), join_keys, "left"
    )
    is_pending = F.col("found").isNull()
    return (
        union_all([joined, broker_changes.filter(~has_id_and_lsn)])
        .groupBy("topic", "msg_partition")
        .agg(
            sum_or_zero(F.when(~is_pending, F.col("copies"))).alias("landed"),
            sum_or_zero(F.when(is_pending, F.col("copies"))).alias("waiting"),
            F.min(F.when(is_pending, F.col("msg_offset"))).alias(
                "first_waiting_offset"
            ),
            F.min(F.when(is_pending, F.col("msg_ts"))).alias("oldest_waiting"),
        )
    )
