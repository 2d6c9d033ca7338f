"""Parse the JSON *tokens* extracted by `operators.payloads` into typed values.

A token is null for a JSON null or a missing member, a space followed by the decoded text for a JSON
string, and raw JSON text for anything else. Each parser returns null on a type mismatch.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowtide.functions.structs import let
from rowtide.functions.times import EPOCH, from_epoch_micros, timestamp_literal

STRING_PREFIX = " "

# ISO 8601 dates and timestamps following `STRING_PREFIX`, either in UTC or with an explicit offset.
_DATE = r"^ (?!0000)\d{4}-\d\d-\d\d"
_TIME = r"[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_UTC_TIMESTAMP_PATTERN = rf"{_DATE}(?:{_TIME}Z?)?\z"
_OFFSET_TIMESTAMP_PATTERN = rf"{_DATE}{_TIME}[+-](?:[01]\d|2[0-3]):[0-5]\d\z"


def is_string(token: Column) -> Column:
    return token.startswith(STRING_PREFIX)


def as_string(token: Column) -> Column:
    return F.when(is_string(token), F.substr(token, F.lit(2)))


def as_bigint(token: Column) -> Column:
    """Parse a JSON integer that has no fraction or exponent and fits in 64 bits."""
    return F.when(~is_string(token), token).try_cast("bigint")


def as_counter(token: Column) -> Column:
    """Parse an integer like `as_bigint`, but also accept a string of digits."""
    return F.when(token.rlike(r"^[ -]?\d+\z"), token).try_cast("bigint")


def as_double(token: Column) -> Column:
    return F.when(~is_string(token), token).try_cast("double")


def as_boolean(token: Column) -> Column:
    return F.when(token.isin("true", "false"), token == "true")


def as_timestamp(token: Column) -> Column:
    """Parse an ISO 8601 string or epoch microseconds as UTC. Return null outside years 1-9999."""
    # Apply offsets manually: Spark's time zone lookup is slow and rejects offsets over 18 hours.
    utc_ts = F.substring_index(token, "Z", 1).try_cast("timestamp_ntz")
    local_ts = F.left(token, F.octet_length(token) - 6).try_cast("timestamp_ntz")
    offset = F.right(token, F.lit(6)).cast("interval hour to minute")
    epoch_ts = from_epoch_micros(
        valid_epoch_or_null(as_bigint(token), timedelta(microseconds=1))
    )
    converted_ts = F.when(
        token.rlike(_OFFSET_TIMESTAMP_PATTERN), local_ts - offset
    ).otherwise(epoch_ts)
    min_ts = timestamp_literal(datetime.min)
    max_ts = timestamp_literal(datetime.max)
    valid_ts = let(converted_ts, lambda ts: F.when(ts.between(min_ts, max_ts), ts))
    return F.when(token.rlike(_UTC_TIMESTAMP_PATTERN), utc_ts).when(
        token.isNotNull(), valid_ts
    )


def valid_epoch_or_null(epoch_value: Column, unit: timedelta) -> Column:
    """Return `epoch_value`, measured in `unit`, if it falls within years 1-9999, else null."""
    min_epoch, max_epoch = (
        (bound - EPOCH) // unit for bound in (datetime.min, datetime.max)
    )
    return F.when(epoch_value.between(min_epoch, max_epoch), epoch_value)
