"""Flatten before/after CDC envelopes into the message format used for ingestion."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.json_members import (
    members_of,
    build_json_object,
    get_member_value,
)
from rowtide.functions.json_tokens import as_bigint, as_string
from rowtide.functions.structs import let
from rowtide.operators.payloads import Payloads
from rowtide.specs import DELETE

CHANGE = "change"
TOMBSTONE = "tombstone"
INVALID = "invalid"


def parse_envelopes(envelopes_df: DataFrame) -> DataFrame:
    """Add `kind` and, for changes, the operation, row ID, timestamps, LSN and transaction ID.

    A change has a string `op` and an object as its row image: `before` for deletes, else `after`.
    Schema validation is left to ingestion.
    """
    payloads = Payloads(
        envelopes_df,
        tokens=["op"],
        integers=["ts_ms"],
        objects={"before": ["id"], "after": ["id"], "source": ["ts_ms", "lsn", "txId"]},
    )
    op = as_string(payloads.token("op"))
    is_change = F.col("kind") == CHANGE

    def apply_to_row_image(value_fn: Callable[[str], Column]) -> Column:
        return F.when(op == DELETE, value_fn("before")).when(
            op.isNotNull(), value_fn("after")
        )

    def read_nested_integer(name: str, nested_name: str) -> Column:
        return F.when(
            is_change & payloads.has_object(name),
            as_bigint(payloads.token(name, nested_name)),
        )

    return payloads.messages_with(
        kind=F.when(F.col("msg_value").isNull(), TOMBSTONE)
        .when(payloads.is_object() & apply_to_row_image(payloads.has_object), CHANGE)
        .otherwise(INVALID),
        op=F.when(is_change, op),
        id=apply_to_row_image(lambda image: read_nested_integer(image, "id")),
        ts_ms=F.when(is_change, payloads.integer("ts_ms")),
        source_ts_ms=read_nested_integer("source", "ts_ms"),
        source_lsn=read_nested_integer("source", "lsn"),
        tx_id=read_nested_integer("source", "txId"),
    )


def with_flat_value(parsed_df: DataFrame) -> DataFrame:
    """Add `flat_value` and `image_members` to parsed envelopes; both are null except for changes.

    The flat message is the verbatim row image, including unknown fields, plus the five `__`
    metadata fields derived from the envelope.
    """
    envelope = F.col("_envelope")
    image = F.col("_image")
    is_delete = F.col("op") == DELETE
    # `source` is parsed only in the rare case that its timestamp or LSN is not an integer.
    source = let(get_member_value(envelope, "source"), members_of)
    metadata = {
        "__op": get_member_value(envelope, "op"),
        "__ts_ms": _integer_text_or_default(
            F.col("ts_ms"), get_member_value(envelope, "ts_ms")
        ),
        "__source_ts_ms": _integer_text_or_default(
            F.col("source_ts_ms"), get_member_value(source, "ts_ms")
        ),
        "__source_lsn": _integer_text_or_default(
            F.col("source_lsn"), get_member_value(source, "lsn")
        ),
        "__deleted": F.when(is_delete, '"true"').otherwise('"false"'),
    }
    pairs = F.concat(
        F.filter(image, lambda member: ~member["name"].isin(*metadata))["pair"],
        F.array(
            *(F.concat(F.lit(f'"{name}":'), value) for name, value in metadata.items())
        ),
    )
    envelope_json = F.when(F.col("kind") == CHANGE, F.col("msg_value").cast("string"))
    image_json = get_member_value(
        envelope, F.when(is_delete, "before").otherwise("after")
    )
    return (
        parsed_df.withColumn("_envelope", members_of(envelope_json))
        .withColumn("_image", let(image_json, members_of))
        .withColumns(
            {
                "image_members": F.array_size(image),
                "flat_value": build_json_object(pairs),
            }
        )
        .drop("_envelope", "_image")
    )


def to_flat_messages(flattened_df: DataFrame) -> DataFrame:
    """Return the changes and tombstones, with `msg_value` replaced by the flattened value."""
    valid_df = flattened_df.filter(F.col("kind") != INVALID)
    return valid_df.withColumn("msg_value", F.col("flat_value").cast("binary"))


def _integer_text_or_default(integer: Column, default: Column) -> Column:
    return F.coalesce(integer.cast("string"), default, F.lit("null"))
