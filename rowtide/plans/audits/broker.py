"""Broker log audits: offset gaps, key distribution and schema drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.functions.json_members import json_type, members_of
from rowtide.operators import decode
from rowtide.operators.payloads import Payloads
from rowtide.operators.timeline import Timeline
from rowtide.shop import CAPTURED_TABLES, TOPIC_PREFIX
from rowtide.sources.dataset import read_messages, read_payloads
from rowtide.specs import TableSpec


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in each broker partition, which may indicate lost messages."""
    partition_cols = ["topic", "msg_partition"]
    messages = read_messages(spark, data_dir).select(
        *partition_cols, "msg_offset", "msg_ts"
    )
    offset = F.col("msg_offset")
    previous_offset = F.col("previous.msg_offset")
    return (
        Timeline(messages, partition_cols, ["msg_offset"])
        .with_previous(messages, "msg_ts")
        .filter(offset > previous_offset + 1)
        .select(
            *partition_cols,
            (previous_offset + 1).alias("first_missing"),
            (offset - 1).alias("last_missing"),
            (offset - previous_offset - 1).alias("missing"),
            F.col("previous.msg_ts").alias("before_ts"),
            F.col("msg_ts").alias("after_ts"),
        )
    )


def key_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message volume, key skew and cross-partition keys for each broker partition.

    A large `top_key_messages` indicates a hot partition that adding consumers cannot fix.
    `stray_keys` counts keys that also occur in another partition, so their order is not guaranteed.
    """
    key = F.col("msg_key")
    partitions_per_key = F.count("*").over(Window.partitionBy("topic", "msg_key"))
    return (
        decode.filter_by_topic_prefix(read_messages(spark, data_dir), TOPIC_PREFIX)
        .groupBy("topic", "msg_partition", "msg_key")
        .agg(F.count("*").alias("messages"))
        .withColumn("strays", key.isNotNull() & (partitions_per_key > 1))
        .groupBy("topic", "msg_partition")
        .agg(
            F.sum("messages").alias("messages"),
            F.count(key).alias("keys"),
            F.max(F.when(key.isNotNull(), F.col("messages"))).alias("top_key_messages"),
            F.count_if("strays").alias("stray_keys"),
        )
    )


def schema_drift_report(
    spark: SparkSession, data_dir: str, specs: Sequence[TableSpec] = CAPTURED_TABLES
) -> DataFrame:
    """Report the JSON fields and types observed in messages, and whether each field is declared.

    An undeclared field is a source column that ingestion drops. Messages that would be rejected
    are counted too, since a type change is what causes the rejection.
    """
    payloads = Payloads(
        decode.filter_captured_tables(read_payloads(spark, data_dir), specs)
    )
    field = F.col("found")
    observed_fields = (
        payloads.messages_with(is_object=payloads.is_object())
        .filter("is_object")
        .withColumn("found", F.explode(members_of(F.col("msg_value").cast("string"))))
        .groupBy(
            "topic", field["name"].alias("member"), json_type(field).alias("json_type")
        )
        .agg(
            F.count("*").alias("messages"),
            F.min("msg_ts").alias("first_seen"),
            F.max("msg_ts").alias("last_seen"),
        )
    )
    is_declared = decode.lookup_by_topic(
        specs,
        lambda spec: F.col("member").isin(*spec.columns, *decode.METADATA_MEMBERS),
    )
    return observed_fields.select(
        decode.table_name_for_topic(specs).alias("table_name"),
        "member",
        "json_type",
        is_declared.alias("declared"),
        "messages",
        "first_seen",
        "last_seen",
    )
