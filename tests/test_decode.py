"""Tests for message decoding and validation. All malformed payloads are synthetic."""

import json
import random
import re
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.types import DateType, DoubleType

from rowtide.functions.times import EPOCH, as_utc
from rowtide.operators import decode
from rowtide.operators.envelopes import parse_envelopes, with_flat_value
from rowtide.operators.feed import parse_feed_events, with_event_data
from rowtide.plans.audits.broker import schema_drift_report
from rowtide.shop import CAPTURED_TABLES, ORDERS
from rowtide.specs import BOOLEAN, STRING, TableSpec
from rowtide.streaming.ingest import ingest_with_schema_evolution
from tests.support import (
    MESSAGE_SCHEMA,
    NOON,
    make_df,
    make_message,
    collect_sorted_tuples,
    write_shop,
)

EIGHT_AM = datetime(2024, 3, 10, 8)

VALID_CASES = [
    (b"{}", {"id": None, "_op": None, "_source_ts": NOON, "_deleted": False}),
    (b" \n{ }\t\r\n", {"id": None}),
    (b'{"created_at":"2024-03-10T08:00:00Z"}', {"created_at": EIGHT_AM}),
    (b'{"created_at":"2024-03-10 08:00:00"}', {"created_at": EIGHT_AM}),
    (b'{"created_at":"2024-03-10T13:30:00+05:30"}', {"created_at": EIGHT_AM}),
    (b'{"created_at":"2024-03-10T07:30:00-00:30"}', {"created_at": EIGHT_AM}),
    (b'{"created_at":"2024-03-09T08:01:00-23:59"}', {"created_at": EIGHT_AM}),
    (b'{"created_at":1710057600000000}', {"created_at": EIGHT_AM}),
    (b'{"created_at":"2024-03-10"}', {"created_at": datetime(2024, 3, 10)}),
    (
        b'{"created_at":"2024-03-10T02:30:00.5"}',
        {"created_at": EIGHT_AM - timedelta(seconds=19799.5)},
    ),
    (b'{"created_at":-1}', {"created_at": EPOCH - timedelta(microseconds=1)}),
    (b'{"created_at":"9999-12-31T23:59:59.999999"}', {"created_at": datetime.max}),
    (b'{"__ts_ms":1710057600000}', {"_event_ts": EIGHT_AM, "_source_ts": EIGHT_AM}),
    (b'{"__ts_ms":5,"__source_ts_ms":"0"}', {"_source_ts": EPOCH}),
    (b'{"__source_lsn":"0100","status":"x"}', {"_source_lsn": 100, "status": "x"}),
    (b'{"id":-9223372036854775808}', {"id": -(2**63)}),
    (b'{"id":"x","id":2}', {"id": 2}),
    (b'{"id":2,"id":null}', {"id": None}),
    (b'{"ID":"x","\\u0069d":3}', {"id": 3}),
    (b'{"quantity":"many","sku":7}', {"id": None}),
    (b'{"x":{"a":1,"a":[{"id":"}"}]},"id":4}', {"id": 4}),
    (
        b'{"status":" \\\\\\" \\u0022\\n\\ud83c\\udf3f\\\\"}',
        {"status": ' \\" "\n\U0001f33f\\'},
    ),
    (b'{"status":""}', {"status": ""}),
    (b'{"status":"12"}', {"status": "12"}),
    (b'{"end":1,"damage":"x"}', {"id": None}),
    (b'{"__op":"d"}', {"_deleted": True}),
    (b'{"__deleted":"true"}', {"_deleted": True}),
    (b'{"__deleted":true}', {"_deleted": False}),
    (b'{"__deleted":{"a":1,"a":2}}', {"_deleted": False}),
]
BAD_JSON = [
    *(
        b"",
        b" ",
        b"null",
        b"12",
        b'"{}"',
        b"[]",
        b'[{"id":1}]',
        b"{",
        b"}",
        b'{"id":1',
        b"{,}",
    ),
    *(
        b'{"id":1}x',
        b'{"id":1}{}',
        b'{"id":1}}',
        b'{"id":1},"x":{}',
        b'{"end":"end"} {}',
    ),
    *(
        b'{"id":1,}',
        b"{'id':1}",
        b"{id:1}",
        b'{"x":NaN}',
        b'{"id":01}',
        b'{"id":1/**/}',
    ),
    *(
        b'{"x":"\xe9"}',
        b"\xef\xbb\xbf{}",
        b'{"status":"a\n,"id":1}',
        b'{"status":"\\q"}',
    ),
]
BAD_FIELD = [
    *(
        b'{"id":%s}' % v
        for v in (b'"1"', b'""', b"1.0", b"1e2", b"true", b"9223372036854775808")
    ),
    *(
        b'{"id":{"a":1,"a":2}}',
        b'{"id":1,"id":[]}',
        b'{"status":12}',
        b'{"__op":false}',
    ),
    *(
        b'{"__source_lsn":%s}' % v
        for v in (b'"-1"', b'"+1"', b'" 1"', b'"1\\n"', b'""', b'"3A/7F"')
    ),
    *(
        b'{"__ts_ms":253402300800000}',
        b'{"created_at":9223372036854775807}',
        b'{"created_at":1.5}',
    ),
    *(
        b'{"created_at":"%s"}' % text
        for text in (
            *(
                b"soon",
                b"2024",
                b"1710057600000000",
                b"2023-02-29",
                b"0000-12-31",
                b"2024-03-10Z",
            ),
            *(
                b"2024-03-10T08:00",
                b"2024-03-10T24:00:00",
                b"2024-03-10T23:59:60",
                b"2024-3-1",
            ),
            *(
                b"2024-03-10T08:00:00.1234567",
                b"2024-03-10T08:00:00+0530",
                b" 2024-03-10",
            ),
            *(b"0001-01-01T00:00:00+00:01", b"9999-12-31T23:59:59-00:01"),
        )
    ),
]


def make_order_messages(spark, values):
    return make_df(
        spark,
        (make_message("orders", i, v) for i, v in enumerate(values)),
        MESSAGE_SCHEMA,
    )


def decode_outcomes(spark, values):
    """Map each order payload to its decoded raw row or its rejection reason."""
    classified_df = decode.classify_messages(
        make_order_messages(spark, values), CAPTURED_TABLES
    )
    valid_rows = decode.raw_rows(classified_df, ORDERS, "msg_offset").collect()
    rejected_rows = decode.dead_letters(classified_df).collect()
    assert len(valid_rows) + len(rejected_rows) == len(values)
    outcomes_by_offset = {r.msg_offset: r.asDict() for r in valid_rows} | {
        r.msg_offset: r.reason for r in rejected_rows
    }
    return {value: outcomes_by_offset[offset] for offset, value in enumerate(values)}


@pytest.fixture(scope="module")
def outcome_of(spark):
    return decode_outcomes(
        spark, [value for value, _ in VALID_CASES] + BAD_JSON + BAD_FIELD
    )


@pytest.mark.parametrize("value, columns", VALID_CASES)
def test_decodes_valid_message(outcome_of, value, columns):
    assert isinstance(outcome_of[value], dict), outcome_of[value]
    assert {name: outcome_of[value][name] for name in columns} == columns


@pytest.mark.parametrize("value", BAD_JSON)
def test_rejects_malformed_or_non_object_payload_as_bad_json(outcome_of, value):
    assert outcome_of[value] == decode.BAD_JSON


@pytest.mark.parametrize("value", BAD_FIELD)
def test_rejects_invalid_type_or_range_as_bad_field(outcome_of, value):
    assert outcome_of[value] == decode.BAD_FIELD


def test_tombstones_are_skipped_unless_their_topic_is_unmapped(spark):
    records = [
        make_message("orders", 1, None),
        make_message("refunds", 2, None),
        make_message("Orders", 3, {}),
    ]
    classified_df = decode.classify_messages(
        make_df(spark, records, MESSAGE_SCHEMA), CAPTURED_TABLES
    )
    assert decode.to_multi_table_rows(classified_df, CAPTURED_TABLES).isEmpty()
    assert [
        row.asDict()
        for row in decode.dead_letters(classified_df).orderBy("msg_offset").collect()
    ] == [record | {"reason": decode.UNMAPPED_TOPIC} for record in records[1:]]


def test_decodes_custom_table_alongside_existing_tables(spark):
    sensors = TableSpec(
        "s", "shop.public.s", {"id": STRING, "on": BOOLEAN, "level": DoubleType()}
    )
    values = [
        {"id": "a", "on": True, "level": 2},
        {"id": 1},
        {"on": "true"},
        {"level": "1.5"},
    ]
    records = [make_message("s", i, v) for i, v in enumerate(values)] + [
        make_message("orders", 9, {"id": 1})
    ]
    classified_df = decode.classify_messages(
        make_df(spark, records, MESSAGE_SCHEMA), [sensors, ORDERS]
    )
    assert [row[:3] for row in decode.raw_rows(classified_df, sensors).collect()] == [
        ("a", True, 2.0)
    ]
    assert [row.id for row in decode.raw_rows(classified_df, ORDERS).collect()] == [1]


def test_rejects_unsupported_column_type(spark):
    with pytest.raises(ValueError, match="unsupported type"):
        decode.classify_messages(
            make_order_messages(spark, []), [TableSpec("t", "t", {"id": DateType()})]
        )


def strict_object(value: bytes) -> dict | None:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(
            value.decode(), parse_constant=reject_constant, parse_float=Decimal
        )
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def reference_outcome(value: bytes):
    payload = strict_object(value)
    if payload is None:
        return decode.BAD_JSON
    iso_pattern = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?)?"
    field_names = ("id", "status", "created_at", "__source_lsn")
    order_id, status, created_at, lsn = (payload.get(name) for name in field_names)
    if isinstance(lsn, str) and re.fullmatch("[0-9]+", lsn):
        lsn = int(lsn)
    try:
        if type(created_at) is int:
            created_at = EPOCH + timedelta(microseconds=created_at)
        elif isinstance(created_at, str) and re.fullmatch(iso_pattern, created_at):
            created_at = as_utc(datetime.fromisoformat(created_at))
    except (ValueError, OverflowError):
        return decode.BAD_FIELD
    type_checks = zip((order_id, status, created_at, lsn), (int, str, datetime, int))
    if any(
        item is not None and type(item) is not expected_type
        for item, expected_type in type_checks
    ):
        return decode.BAD_FIELD
    return {
        "id": order_id,
        "status": status,
        "created_at": created_at,
        "_source_lsn": lsn,
    }


@pytest.fixture(scope="module")
def mutations():
    """Generate fuzzed variants of a valid payload, each with up to three random edits."""
    original = (
        b'{"id":12, "status":"a\\"b\\\\","created_at":"2024-02-29T23:10:05.25+05:30",'
        b'"x":{"y":[1.50,null,"}"]},"__z":[{}],"__source_lsn":"77"}'
    )
    rng, values = random.Random(7), set()
    while len(values) < 6000:
        value = bytearray(original)
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(value) + 1)
            replacement = rng.choices(
                b'{}[]",:\\ \n019-+.eZT_\xc3', k=rng.randint(0, 1)
            )
            value[position : position + rng.choice([0, 1, 1, rng.randint(2, 40)])] = (
                replacement
            )
        values.add(bytes(value))
    return sorted(values)


def test_decoding_fuzzed_payloads_matches_python_reference(spark, mutations):
    outcome_types = set()
    for value, outcome in decode_outcomes(spark, mutations).items():
        expected = reference_outcome(value)
        if isinstance(outcome, dict) and isinstance(expected, dict):
            outcome = {name: outcome[name] for name in expected}
        assert outcome == expected, value
        outcome_types.add(expected if isinstance(expected, str) else "landed")
    assert outcome_types == {"landed", decode.BAD_JSON, decode.BAD_FIELD}


def test_event_data_excludes_connector_metadata_fields(spark, mutations):
    nested_json = b"[" * 40 + b'{"__k":"]"}' + b"]" * 40
    values = [
        *mutations,
        b'{"a":1,"\\u005f_op":"c","a":2,"_b":{"__c":0.1234567890123456789012345}}',
        b'{"first":1,"deep":' + nested_json + b',"__op":"u","last":null}',
        b'{"long":"' + b'\\"x' * 200_000 + b'","wide":[' + b'"v",' * 50_000 + b"0]}",
    ]
    events = with_event_data(
        parse_feed_events(make_order_messages(spark, values))
    ).collect()
    expected = {
        offset: {
            name: item for name, item in payload.items() if not name.startswith("__")
        }
        for offset, payload in enumerate(map(strict_object, values))
        if payload is not None
    }
    assert {
        row.msg_offset: strict_object(row.data.encode()) for row in events
    } == expected
    assert all(row.data_members == len(expected[row.msg_offset]) for row in events)


def test_envelope_unwrapping_preserves_row_image_verbatim(spark):
    values = [
        b'{"op":"u","after":{"id":5,"kg":13.0,"n":1e2,"__op":"x","v":null},"source":{"lsn":"9"}}',
        b'{"op":"d","before":{},"after":{"id":6},"ts_ms":7,"source":[{"lsn":1}]}',
        b'{"op":"c","after":{"id":1},"after":7}',
        b'{"op":4,"after":{"id":1}}',
        None,
    ]
    unwrapped_df = with_flat_value(
        parse_envelopes(make_order_messages(spark, values))
    ).orderBy("msg_offset")
    assert [
        tuple(r)
        for r in unwrapped_df.select("kind", "id", "source_lsn", "flat_value").collect()
    ] == [
        (
            "change",
            5,
            None,
            '{"id":5,"kg":13.0,"n":1e2,"v":null,"__op":"u","__ts_ms":null,'
            '"__source_ts_ms":null,"__source_lsn":"9","__deleted":"false"}',
        ),
        (
            "change",
            None,
            None,
            '{"__op":"d","__ts_ms":7,"__source_ts_ms":null,"__source_lsn":null,"__deleted":"true"}',
        ),
        ("invalid", None, None, None),
        ("invalid", None, None, None),
        ("tombstone", None, None, None),
    ]


ROUND_TRIP_SENSITIVE_JSON = '{"a":13.0,"a":1e400,"b":0.1234567890123456789012345678901234567890123,"c":"],\\"}"}'
EXTREME_FIELDS = [
    *(
        f'"x":{"[" * depth}{ROUND_TRIP_SENSITIVE_JSON}{"]" * depth}'
        for depth in (7, 8, 17, 40, 1100)
    ),
    '"x":' + '{"y":' * 1100 + ROUND_TRIP_SENSITIVE_JSON + "}" * 1100,
    '"x":' + "9" * 1200,
    '"x":0.' + "9" * 1200,
    '"' + "n" * 60_000 + '" : 1',
    '"x":{"v":"'
    + ":" * 60_000
    + '","'
    + '\\"' * 60_000
    + '":1,"'
    + "m" * 60_000
    + '":[]}',
]


def test_accepts_deeply_nested_or_oversized_unknown_fields(spark):
    row_images = [
        f'{{{field},"id":7,"kg":13.0,"status":"x"}}' for field in EXTREME_FIELDS
    ]
    values = [row_image.encode() for row_image in row_images]
    assert [
        (row["id"], row["status"]) for row in decode_outcomes(spark, values).values()
    ] == [(7, "x")] * len(values)

    events_df = with_event_data(parse_feed_events(make_order_messages(spark, values)))
    assert collect_sorted_tuples(events_df, "msg_offset", "data") == list(
        enumerate(row_images)
    )

    envelopes = [
        b' {"after" : %s, "op":"c", "source":{"lsn":5}}' % value for value in values
    ]
    unwrapped_df = with_flat_value(
        parse_envelopes(make_order_messages(spark, envelopes))
    )
    metadata_suffix = ',"__op":"c","__ts_ms":null,"__source_ts_ms":null,"__source_lsn":5,"__deleted":"false"}'
    expected = [
        (offset, 7, row_image[:-1] + metadata_suffix)
        for offset, row_image in enumerate(row_images)
    ]
    assert (
        collect_sorted_tuples(unwrapped_df, "msg_offset", "id", "flat_value")
        == expected
    )


def test_rejects_invalid_deeply_nested_or_oversized_fields(spark):
    long_name = b"n" * 60_000
    values = [
        b'{"%s\\q":1}' % long_name,
        b'{"x":["%s":1]}' % long_name,
        b'{"x":%s}' % (b"[" * 1100),
    ]
    assert set(decode_outcomes(spark, values).values()) == {decode.BAD_JSON}
    assert set(decode_outcomes(spark, [b'{"id":%s}' % (b"9" * 1200)]).values()) == {
        decode.BAD_FIELD
    }


def test_deeply_nested_field_is_reported_as_schema_drift_and_added_as_column(
    spark, tmp_path
):
    nested_json = "[" * 40 + ROUND_TRIP_SENSITIVE_JSON + "]" * 40
    value = f'{{"x":1,"x":{nested_json},"id":7,"note":"kept"}}'.encode()
    data_dir = write_shop(tmp_path, change_messages=[make_message("orders", 1, value)])
    drift = collect_sorted_tuples(
        schema_drift_report(spark, data_dir), "member", "json_type"
    )
    assert drift == [("id", "number"), ("note", "string"), ("x", "array")]
    assert collect_sorted_tuples(
        ingest_with_schema_evolution(spark, data_dir), "x", "note"
    ) == [(nested_json, "kept")]
