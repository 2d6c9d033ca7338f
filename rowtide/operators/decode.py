"""Validate flattened CDC messages and decode them into raw table rows.

All transformations are stateless projections, so they work in both batch and streaming queries.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions import json_tokens as tokens
from rowtide.functions.structs import named_struct
from rowtide.functions.times import from_epoch_micros
from rowtide.operators.payloads import Payloads
from rowtide.specs import DELETE, TableSpec

# Rejection reasons, in evaluation order.
UNMAPPED_TOPIC = "unmapped_topic"
BAD_JSON = "bad_json"
BAD_FIELD = "bad_field"

_TOKEN_PARSERS = {
    "boolean": tokens.as_boolean,
    "double": tokens.as_double,
    "string": tokens.as_string,
    "timestamp_ntz": tokens.as_timestamp,
}

# Metadata fields that the connector adds to each row image. `__deleted` never causes a rejection.
_CHECKED_METADATA = {
    "__op": "string",
    "__ts_ms": "epoch_millis",
    "__source_ts_ms": "epoch_millis",
    "__source_lsn": "counter",
}
_UNCHECKED_METADATA = {"__deleted": "string"}
METADATA_MEMBERS = (*_CHECKED_METADATA, *_UNCHECKED_METADATA)


def filter_by_topic_prefix(messages_df: DataFrame, topic_prefix: str) -> DataFrame:
    """Return the messages for one source schema, including tables that are not captured."""
    return messages_df.filter(F.col("topic").startswith(topic_prefix))


def filter_captured_tables(
    messages_df: DataFrame, specs: Sequence[TableSpec]
) -> DataFrame:
    """Return the messages for the given tables."""
    return messages_df.filter(F.col("topic").isin([spec.topic for spec in specs]))


def lookup_by_topic(
    specs: Sequence[TableSpec], value_fn: Callable[[TableSpec], Column]
) -> Column:
    """Return `value_fn(spec)` for the table mapped to a message's topic, or null if unmapped."""
    return F.coalesce(
        *(F.when(F.col("topic") == spec.topic, value_fn(spec)) for spec in specs)
    )


def table_name_for_topic(specs: Sequence[TableSpec]) -> Column:
    """Return the name of the table mapped to a message's topic, or null if unmapped."""
    return lookup_by_topic(specs, lambda spec: F.lit(spec.name))


def classify_messages(messages_df: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Parse each message once and validate it.

    Adds `reason`, set only for rejected messages, and `decoded`, a struct of typed fields. Split
    the result with `raw_rows` and `dead_letters`; tombstones on mapped topics appear in neither.
    """
    members = {
        _decoded_field_name(name, type_name): (name, type_name)
        for field_types in (
            _CHECKED_METADATA,
            _UNCHECKED_METADATA,
            *map(_column_types, specs),
        )
        for name, type_name in field_types.items()
    }
    payloads = Payloads(
        messages_df,
        tokens=[
            name for name, type_name in members.values() if type_name in _TOKEN_PARSERS
        ],
        integers=[
            name
            for name, type_name in members.values()
            if type_name not in _TOKEN_PARSERS
        ],
    )

    def is_invalid_field(field: str) -> Column:
        topics = [spec.topic for spec in specs if field in _checked_fields(spec)]
        decode_failed = F.col("decoded")[field].isNull() & payloads.has(
            members[field][0]
        )
        return decode_failed & F.col("topic").isin(topics)

    return payloads.messages_with(
        decoded=named_struct(
            **{
                field: read_member(payloads, *member)
                for field, member in members.items()
            }
        ),
        reason=F.when(table_name_for_topic(specs).isNull(), UNMAPPED_TOPIC)
        .when(F.col("msg_value").isNull(), None)
        .when(~payloads.is_object(), BAD_JSON)
        .when(reduce(or_, map(is_invalid_field, members)), BAD_FIELD),
    )


def read_member(payloads: Payloads, name: str, type_name: str) -> Column:
    """Decode a JSON member as a column type, "counter" or "epoch_millis"; null if invalid."""
    if type_name in _TOKEN_PARSERS:
        return _TOKEN_PARSERS[type_name](payloads.token(name))
    if type_name == "epoch_millis":
        return tokens.valid_epoch_or_null(
            payloads.integer(name, True), timedelta(milliseconds=1)
        )
    if type_name in ("bigint", "counter"):
        return payloads.integer(name, or_digits=type_name == "counter")
    raise ValueError(f"column {name} has the unsupported type {type_name}")


def _column_types(spec: TableSpec) -> dict[str, str]:
    return {name: data_type.simpleString() for name, data_type in spec.columns.items()}


def _decoded_field_name(name: str, type_name: str) -> str:
    """Build a field name so that columns with the same name and type are decoded only once."""
    return f"{name} {type_name}"


def _checked_fields(spec: TableSpec) -> list[str]:
    return [
        _decoded_field_name(name, type_name)
        for name, type_name in {**_column_types(spec), **_CHECKED_METADATA}.items()
    ]


def _decoded_columns(field_types: Mapping[str, str]) -> dict[str, Column]:
    return {
        name: F.col("decoded")[_decoded_field_name(name, type_name)]
        for name, type_name in field_types.items()
    }


def is_accepted() -> Column:
    """Return whether a classified message is neither rejected nor a tombstone."""
    return F.col("reason").isNull() & F.col("msg_value").isNotNull()


def filter_after_lsn(classified_df: DataFrame, lsn: int) -> DataFrame:
    """Drop accepted messages whose LSN is null or at most `lsn`, keeping all other messages."""
    return classified_df.filter(
        ~is_accepted() | (_decoded_columns(_CHECKED_METADATA)["__source_lsn"] > lsn)
    )


def raw_rows(
    classified_df: DataFrame, spec: TableSpec, *extra_cols: Column | str
) -> DataFrame:
    """Return the accepted rows for one raw table, followed by `extra_cols` from their messages."""
    return to_multi_table_rows(
        filter_captured_tables(classified_df, [spec]), [spec], *extra_cols
    )


def to_multi_table_rows(
    classified_df: DataFrame, specs: Sequence[TableSpec], *extra_cols: Column | str
) -> DataFrame:
    """Return several tables' raw rows in one DataFrame. Columns a row's table lacks are null."""
    exprs_by_column = defaultdict(list)
    for spec in specs:
        for name, value in _decoded_columns(_column_types(spec)).items():
            exprs_by_column[name].append(F.when(F.col("topic") == spec.topic, value))
    columns = [
        F.coalesce(*exprs).alias(name) for name, exprs in exprs_by_column.items()
    ]
    return classified_df.filter(is_accepted()).select(
        *columns, *_metadata_columns(), *extra_cols
    )


def _metadata_columns() -> list[Column]:
    """Return the five metadata columns of an accepted message.

    A message without a timestamp falls back to its arrival time rather than the current time, so
    reprocessing assigns it to the same day.
    """
    decoded = _decoded_columns({**_CHECKED_METADATA, **_UNCHECKED_METADATA})
    sent_at = from_epoch_micros(decoded["__ts_ms"] * 1000)
    committed_at = from_epoch_micros(decoded["__source_ts_ms"] * 1000)
    is_deleted = decoded["__op"].eqNullSafe(DELETE) | decoded["__deleted"].eqNullSafe(
        "true"
    )
    return [
        decoded["__op"].alias("_op"),
        sent_at.alias("_event_ts"),
        F.coalesce(committed_at, sent_at, "msg_ts").alias("_source_ts"),
        decoded["__source_lsn"].alias("_source_lsn"),
        is_deleted.alias("_deleted"),
    ]


def dead_letters(classified_df: DataFrame) -> DataFrame:
    """Return the rejected messages, unchanged, with their `reason`."""
    return classified_df.filter(F.col("reason").isNotNull()).drop("decoded")


def decode_changes(
    messages_df: DataFrame, spec: TableSpec, *extra_cols: Column | str
) -> DataFrame:
    """Decode one table's raw rows, for consumers that leave dead-letter handling to ingestion."""
    return raw_rows(
        classify_messages(filter_captured_tables(messages_df, [spec]), [spec]),
        spec,
        *extra_cols,
    )
