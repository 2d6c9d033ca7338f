"""Split a JSON object into its top-level members and reassemble it, preserving their raw text.

Values are extracted as substrings rather than parsed and reserialized, so `13.0` stays `13.0` and a
30-digit decimal keeps its precision. The input must be a valid JSON object.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowtide.functions.structs import let, named_struct

_MEMBERS_SCHEMA = "array<struct<name:string,pair:string>>"

# These regexes assume valid JSON. Repeated groups are possessive to avoid stack overflows on long
# values. A regex cannot match arbitrary nesting, so they only cover the common shallow objects.
_PATTERN_DEPTH = 8
_STRING = r'"[^"\\]*(?:\\.[^"\\]*)*+"'
_NON_STRUCTURAL_CHARS = r'[^"\[\]{}]*'
_CONTAINER = reduce(
    lambda inner, _: r"[\[{]"
    + f"{_NON_STRUCTURAL_CHARS}(?:(?:{_STRING}|{inner}){_NON_STRUCTURAL_CHARS})*+"
    + r"[\]}]",
    range(_PATTERN_DEPTH),
    "(?!)",
)
_NAME = _STRING + r"\s*:\s*"
_NEXT_PAIR = r"\G\s*[{,]\s*" + rf"({_NAME}(?:{_STRING}|[\w.+-]+|{_CONTAINER}))"
_TOKEN = _STRING + r'|[\[\]{},]|[^"\[\]{},]+'

# Maps a value's last character to its JSON type. Any other character indicates a number.
_TYPE_BY_LAST_CHAR = {
    '"': "string",
    "}": "object",
    "]": "array",
    "e": "boolean",
    "l": "null",
}


def members_of(text: Column) -> Column:
    """Return an array of structs with `name` (decoded key) and `pair` (raw `"name":value` text).

    For duplicate keys, the last occurrence wins. Objects that are deeply nested, have duplicate
    keys or exceed the limits of `json_object_keys` fall back to an equivalent token scan.
    """

    def zip_or_scan(extracted: Column) -> Column:
        names = extracted["name"]
        pairs = extracted["pair"]
        can_zip = F.size(F.array_distinct(names)) == F.size(names)
        can_zip &= F.size(pairs) == F.size(names)
        return F.when(
            can_zip, F.arrays_zip(names, pairs).cast(_MEMBERS_SCHEMA)
        ).otherwise(_scan_top_level_members(text))

    pairs = F.regexp_extract_all(text, F.lit(_NEXT_PAIR), 1)
    return let(named_struct(name=F.json_object_keys(text), pair=pairs), zip_or_scan)


def _scan_top_level_members(text: Column) -> Column:
    """Extract members by tokenizing the object and splitting on top-level commas and braces."""

    def scan_token(state: Column, token: Column) -> Column:
        depth = state["depth"]
        position = state["place"] + 1
        is_boundary = ((token == "{") & (depth == 0)) | (
            token.isin(",", "}") & (depth == 1)
        )
        depth_delta = (
            F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        )
        boundaries = F.when(
            is_boundary, F.array_append(state["cuts"], position)
        ).otherwise(state["cuts"])
        return named_struct(depth=depth + depth_delta, place=position, cuts=boundaries)

    def parse_member(pair: Column) -> Column:
        quoted_name = F.regexp_extract(pair, _STRING, 0)
        return named_struct(
            name=F.get_json_object(quoted_name, "$"),
            pair=F.btrim(pair, F.lit(" \t\r\n")),
        )

    def split_members(tokens: Column) -> Column:
        def join_tokens(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(tokens, start + 1, end - start - 1), "")

        initial_state = named_struct(
            depth=F.lit(0), place=F.lit(0), cuts=F.array().cast("array<int>")
        )
        boundaries = F.aggregate(tokens, initial_state, scan_token)["cuts"]
        pairs = let(
            boundaries, lambda b: F.zip_with(b, F.slice(b, 2, F.size(b)), join_tokens)
        )
        return F.transform(
            F.filter(pairs, lambda pair: pair.contains(":")), parse_member
        )

    def deduplicate_by_name(members: Column) -> Column:
        def keep_last(reversed_names: Column) -> Column:
            return F.filter(
                members,
                lambda m, i: F.array_position(reversed_names, m["name"]) + i
                == F.size(members),
            )

        return let(F.reverse(members["name"]), keep_last)

    return let(
        let(F.regexp_extract_all(text, F.lit(_TOKEN), 0), split_members),
        deduplicate_by_name,
    )


def value_text(member: Column) -> Column:
    """Return a member's value as raw JSON text."""
    return F.regexp_replace(member["pair"], "^" + _NAME, "")


def get_member_value(members: Column, name: Column | str) -> Column:
    """Return the named member's value as raw JSON text, or null if the member is missing."""
    return value_text(
        F.get(F.filter(members, lambda member: member["name"] == name), 0)
    )


def json_type(member: Column) -> Column:
    """Return a member's JSON type: `null`, `boolean`, `number`, `string`, `array` or `object`."""
    cases = (
        F.when(member["pair"].endswith(char), type_name)
        for char, type_name in _TYPE_BY_LAST_CHAR.items()
    )
    return F.coalesce(*cases, F.lit("number"))


def build_json_object(pairs: Column) -> Column:
    """Build a JSON object from an array of `"name":value` strings."""
    return F.concat(F.lit("{"), F.array_join(pairs, ","), F.lit("}"))
