"""Arithmetic on timezone-naive UTC timestamps.

Spark's `unix_micros`, `date_trunc` and `date_format` convert through the session time zone, which
shifts values around DST transitions. These expressions avoid that by using `timestamp_ntz`.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)


def as_utc(value: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be in UTC already."""
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None) if value.tzinfo else value
    )


def utc_now() -> datetime:
    return as_utc(datetime.now(timezone.utc))


def timestamp_literal(value: datetime) -> Column:
    """Return `value` as a `timestamp_ntz` literal in UTC."""
    return F.lit(as_utc(value).isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end - start` in seconds, as an exact decimal."""
    return (end - start).cast("decimal(20,6)")


def millis_between(start: Column, end: Column) -> Column:
    """Return `end - start` in milliseconds, truncated toward zero."""
    return (seconds_between(start, end) * 1000).cast("bigint")


def epoch_millis(ts: Column) -> Column:
    """Return milliseconds since the Unix epoch, rounded down."""
    day = ts.cast("date")
    millis_since_midnight = ((ts - day.cast("timestamp_ntz")) * 1000).cast("bigint")
    return F.unix_date(day).cast("bigint") * 86_400_000 + millis_since_midnight


def from_epoch_micros(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, timestamp_literal(EPOCH))


def hour_start(ts: Column) -> Column:
    return F.timestamp_add("HOUR", F.hour(ts), ts.cast("date").cast("timestamp_ntz"))


def format_timestamp(ts: Column) -> Column:
    """Format a timestamp as `YYYY-MM-DD hh:mm:ss.ffffff`, always with six fractional digits."""
    text = ts.cast("string")
    return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(
        F.concat(text, F.lit(".000000"))
    )
