"""Strict, type-aware parsing of JSON payloads, in the JVM.

On its own, `from_json` reads `12` and `"12"` as the same string and ignores trailing content after
the first value. The variant type distinguishes them, but is slower and fails on duplicate keys. The
text is therefore preprocessed with string replacements:

- A space is inserted after every quote. After a closing quote it is whitespace; after an opening
  quote it is a prefix that marks a string, which is the token format of `functions.json_tokens`.
- A sentinel member "end" is appended. The parser sees it only if the first object closes at the
  very end of the payload, and a payload cannot spoof it because all its own keys are prefixed.
- The parser's key length limit is not configurable, so a very long key is rewritten as the value
  of an empty key. It is still validated, and would not have matched a declared column anyway.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from rowtide.functions.json_tokens import STRING_PREFIX, as_bigint, as_counter
from rowtide.operators.frames import with_computed_once
from rowtide.specs import BIGINT, STRING, build_schema

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
    **dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)),
}
_LONG_NAME_CHARS = 10_000
_LONG_NAME = rf'"[^"]{{{_LONG_NAME_CHARS},}}+"(?=\s*+:)'
_UP_TO_LONG_NAME = rf'\G((?:[^"]++|(?!{_LONG_NAME})"[^"]*+")*+)({_LONG_NAME})'


class Payloads:
    """Parses the requested JSON members from each message's `msg_value`.

    Keys are case-sensitive, and duplicate keys resolve to the last value. `objects` maps members
    expected to be objects to the nested tokens to extract. Integers and objects are parsed directly
    into their types, which is twice as fast as tokenizing them; the rare payload for which that
    fails is reparsed as tokens.
    """

    def __init__(
        self,
        messages_df: DataFrame,
        tokens: Collection[str] = (),
        integers: Collection[str] = (),
        objects: Mapping[str, Collection[str]] | None = None,
    ):
        typed_fields = {name: BIGINT for name in integers if name not in tokens}
        for name, nested_names in (objects or {}).items():
            typed_fields[name] = _build_prefixed_schema(
                dict.fromkeys(nested_names, STRING)
            )
        self._typed = typed_fields
        self._columns = messages_df.columns
        self._first = F.col("_first")
        self._second = F.col("_second")

        text = F.col("_text")
        parse_failed = self._first["damage"].isNotNull()
        self._rows = (
            messages_df.withColumn(
                "_text", _normalize_escaped_quotes(F.col("msg_value").cast("string"))
            )
            .withColumn("_text", _rewrite_long_names(text))
            .withColumn("_text", _add_parse_markers(text))
            .withColumn(
                "_first",
                _parse(text, {**dict.fromkeys(tokens, STRING), **typed_fields}),
            )
            .withColumn(
                "_second",
                F.when(parse_failed, _parse(text, dict.fromkeys(typed_fields, STRING))),
            )
        )

    def is_object(self) -> Column:
        """Return whether the payload is exactly one strict UTF-8 JSON object.

        The other accessors are only meaningful when this is true.
        """
        return self._first["end"].isNotNull() & self._second["damage"].isNull()

    def has(self, name: str) -> Column:
        """Return whether a member is present and not null."""
        return self._either(name, F.isnotnull, F.isnotnull)

    def has_object(self, name: str) -> Column:
        return self._either(name, F.isnotnull, lambda token: token.startswith("{"))

    def token(self, name: str, nested_name: str | None = None) -> Column:
        """Return the token of a top-level member, or of a member nested in one of the `objects`."""
        member = self._first[STRING_PREFIX + name]
        return member if nested_name is None else member[STRING_PREFIX + nested_name]

    def integer(self, name: str, or_digits: bool = False) -> Column:
        """Read a member as a 64-bit JSON integer. With `or_digits`, also accept a digit string."""
        return self._either(
            name, lambda value: value, as_counter if or_digits else as_bigint
        )

    def messages_with(self, **columns: Column) -> DataFrame:
        """Add `columns` to the messages. Each may reference parsed members and earlier columns."""
        df = self._rows
        for name, value in columns.items():
            df = df.withColumn(name, value)
        packed_df = df.select(*self._columns, F.struct(*columns).alias("_packed"))
        return with_computed_once(packed_df, _read=F.col("_packed")).select(
            *self._columns, "_read.*"
        )

    def _either(self, name: str, from_typed, from_token) -> Column:
        if name not in self._typed:
            return from_token(self.token(name))
        field = STRING_PREFIX + name
        return F.when(self._second.isNull(), from_typed(self._first[field])).otherwise(
            from_token(self._second[field])
        )


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def _normalize_escaped_quotes(text: Column) -> Column:
    """Return equivalent, trimmed JSON where every quote delimits a string; null if not UTF-8."""
    trimmed = F.rtrim(text, F.lit(" \t\r\n"))
    normalized = _replace(_replace(trimmed, "\\\\", "\\u005c"), '\\"', "\\u0022")
    is_normalized = text.endswith("}") & ~text.contains("\\")
    return F.when(
        F.is_valid_utf8(text), F.when(is_normalized, text).otherwise(normalized)
    )


def _rewrite_long_names(text: Column) -> Column:
    rewritten = F.regexp_replace(text, _UP_TO_LONG_NAME, '$1"":$2,""')
    return F.when(F.octet_length(text) > _LONG_NAME_CHARS, rewritten).otherwise(text)


def _add_parse_markers(text: Column) -> Column:
    unclosed_json = F.substr(
        text.cast("binary"), F.lit(1), F.octet_length(text) - 1
    ).cast("string")
    sentinel = F.when(text.contains('"'), ',"end":"end"}').otherwise('"end":"end"}')
    return F.when(
        text.endswith("}"),
        F.concat(_replace(unclosed_json, '"', '"' + STRING_PREFIX), sentinel),
    )


def _build_prefixed_schema(field_types: Mapping[str, DataType]) -> StructType:
    return build_schema(
        {STRING_PREFIX + name: data_type for name, data_type in field_types.items()}
    )


def _parse(text: Column, field_types: Mapping[str, DataType]) -> Column:
    return F.from_json(
        text,
        _build_prefixed_schema(field_types).add("end", STRING).add("damage", STRING),
        _STRICT_JSON_OPTIONS,
    )
