"""Generate a synthetic shop dataset with a high rate of edge cases.

Values are drawn from small pools, so ties, nulls, duplicates and boundary values often coincide.
One hot key holds about a third of each table. All names, addresses and corrupt data are synthetic.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from rowtide.functions.times import EPOCH
from rowtide.shop import (
    CAPTURED_TABLES,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    REFUNDS,
    STATUS_FLOW,
)
from rowtide.specs import TableSpec
from tests.support import make_message, write_shop

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)

KEY_COUNTS = {ORDERS: 120, ORDER_ITEMS: 400, CUSTOMERS: 30, PRODUCTS: 9, REFUNDS: 9}
BOUNDARY_TIMES = [
    datetime.fromisoformat(text)
    for text in (
        "1582-10-10T01:00",
        "2024-12-30",
        "2025-02-01",
        "2025-03-01T12:00",
        "2025-03-09T02:30",
        "2025-03-31T12:00",
        "2025-04-01",
        "2025-04-23",
        "2025-04-23T12:00",
        "2025-04-29",
        "2025-04-30",
        "2025-05-07",
    )
]
EXTREME_TIMES = [
    datetime(1, 1, 1),
    EPOCH - MICROSECOND,
    EPOCH,
    datetime(9999, 12, 31, 23, 59, 59),
]
EXTREME_KEYS = {2: 2**63 - 1, 3: -(2**63), 4: 2**53 + 1}
UNKNOWN_KEY = 10_000
LOG_POSITIONS = [
    base + step for base in (0, 6 * 10**14, 9 * 10**14) for step in range(-4, 5)
]
STRING_VALUES = {
    "status": [*STATUS_FLOW, *STATUS_FLOW, "pending", "Delivered", "shipped ", ""],
    "name": [
        "Ann",
        'say "hi", \\',
        "two\r\nlines",
        " padded ",
        "NULL",
        "",
        "\U0001f33f",
        "～",
    ],
    "email": [
        *(f"u{n}@example.test" for n in range(150)),
        " U1@example.test ",
        "É@x",
        "é@x",
        "",
    ],
    "city": ["Oslo", "oslo", "Lima", "Malmö", "Malmö", ""],
    "sku": ["A", "a", "B", "C", "D", ""],
    "category": ["Tools", "tools ", "Tea"],
}
MALFORMED_PAYLOADS = [
    None,
    b"",
    b'{"id":1',
    b"[{}]",
    b"null",
    b'"{}"',
    b'{"name":"\xe9"}',
    b"{}",
]
INVALID_FIELDS = [
    {"id": 1.5},
    {"id": "7"},
    {"__op": 3},
    {"__source_ts_ms": "x"},
    {"__ts_ms": 10**17},
]
UNDECLARED_FIELDS = [
    {"parcel": {"kg": 13.0, "__tags": ["a,}", None]}},
    {"vip": True},
    {"vip": "yes"},
]


class _DataGenerator(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.08 else value

    def key(self, spec: TableSpec) -> int:
        key_index = 1 if self.random() < 0.33 else self.randint(-1, KEY_COUNTS[spec])
        return EXTREME_KEYS.get(key_index, key_index)

    def near_bound(self) -> datetime:
        return (
            self.choice(BOUNDARY_TIMES) + self.choice([-1, 0, 0, 1, 1500]) * MICROSECOND
        )

    def in_sale_week(self) -> datetime:
        hours = self.choice([0, 0, 0, 1, 7, 24, 25, 48, 60])
        return (
            datetime(2025, 5, 4, 23) + hours * HOUR + self.choice([0, 0, 1, 5]) * MINUTE
        )

    def value(self, spec: TableSpec, column: str):
        key_specs = {
            "id": spec,
            "customer_id": CUSTOMERS,
            "order_id": ORDERS,
            "product_id": PRODUCTS,
        }
        if column in key_specs:
            is_dangling = column != "id" and self.random() < 0.05
            return UNKNOWN_KEY if is_dangling else self.key(key_specs[column])
        if column.endswith("_at"):
            return (
                self.choice(EXTREME_TIMES) if self.random() < 0.1 else self.near_bound()
            )
        if column == "quantity":
            return self.choice([-1, 0, 1, 1, 2])
        if column.endswith("_cents"):
            return self.choice([-250, 0, 100, 200, 333])
        return self.choice(STRING_VALUES.get(column, STRING_VALUES["name"]))

    def image(self, spec: TableSpec) -> dict:
        return {column: self.maybe(self.value(spec, column)) for column in spec.columns}

    def operation(self) -> str | None:
        return self.maybe(self.choice("cccuuurddD"))

    def raw_rows(self, spec: TableSpec) -> list[dict]:
        delays = [0 * SECOND, -1500 * MICROSECOND, HOUR, HOUR + MICROSECOND, 900 * HOUR]
        rows = []
        for _ in range(KEY_COUNTS[spec] * 5 + 60):
            commit_ts = self.near_bound()
            metadata = {
                "_op": self.operation(),
                "_event_ts": self.maybe(commit_ts + self.choice(delays)),
                "_source_ts": commit_ts,
                "_source_lsn": self.maybe(self.choice(LOG_POSITIONS)),
                "_deleted": self.random() < 0.2,
            }
            row = self.image(spec) | metadata
            duplicates = [
                row,
                row | {"_event_ts": commit_ts},
                row | self.image(spec) | {"id": row["id"]},
            ]
            rows += [
                row,
                *(duplicate for duplicate in duplicates if self.random() < 0.1),
            ]
        self.shuffle(rows)
        return rows

    def wire_image(self, spec: TableSpec) -> dict:
        def encode_value(value):
            if not isinstance(value, datetime):
                return value
            encodings = [
                (value - EPOCH) // MICROSECOND,
                f"{value.isoformat()}Z",
                f"{value}+05:30",
            ]
            return self.choice(encodings)

        image = {
            column: encode_value(value) for column, value in self.image(spec).items()
        }
        return image | (self.choice(UNDECLARED_FIELDS) if self.random() < 0.2 else {})

    def millis(self) -> int | None:
        return self.maybe(
            (self.in_sale_week() - EPOCH) // MILLISECOND + self.choice([0, 0, 1])
        )

    def flat_message(self, spec: TableSpec) -> dict:
        lsn = self.choice(LOG_POSITIONS)
        metadata = {
            "__op": self.operation(),
            "__ts_ms": self.millis(),
            "__source_ts_ms": self.millis(),
            "__source_lsn": self.maybe(self.choice([lsn, lsn, str(lsn)])),
            "__deleted": self.choice(["false", "false", "true", True, None]),
        }
        invalid_fields = self.choice(INVALID_FIELDS) if self.random() < 0.05 else {}
        return self.wire_image(spec) | metadata | invalid_fields

    def envelope(self, spec: TableSpec) -> dict:
        source = {
            "ts_ms": self.millis(),
            "txId": self.choice([1, 2, 3, 4, "5", 2**63]),
            "lsn": self.maybe(self.choice(LOG_POSITIONS)),
        }
        return {
            "before": self.maybe(self.wire_image(spec)),
            "after": self.choice([self.wire_image(spec)] * 8 + [None, {}, [], "{}"]),
            "source": self.choice([source] * 8 + [None, "gone"]),
            "op": self.operation(),
            "ts_ms": self.choice([self.millis(), self.millis(), "12", 1.5]),
        }

    def broker_log(self, make_payload, count: int) -> list[dict]:
        records, offset = [], 0
        for _ in range(count):
            spec = self.choice([*CAPTURED_TABLES, ORDERS, ORDERS, ORDER_ITEMS, REFUNDS])
            value = json.dumps(
                make_payload(spec), indent=self.choice([None, 1])
            ).encode()
            if self.random() < 0.08:
                value = self.choice(MALFORMED_PAYLOADS)
            for _ in range(self.choice([1, 1, 1, 2])):
                offset += 1
                arrival_ts = (
                    self.in_sale_week()
                    + self.choice([0, 0, 1, 999, 10**7]) * MICROSECOND
                )
                record = make_message(spec.name, offset, value, msg_ts=arrival_ts)
                record["msg_partition"] = self.choice([0, 0, 0, 1])
                record["msg_key"] = self.maybe(b'{"id":%d}' % self.key(spec))
                if self.random() < 0.03:
                    record["topic"] = self.choice(
                        ["shop_public.orders", "shop.public.x.orders"]
                    )
                records.append(record)
        self.shuffle(records)
        return records

    def commit(self, commit_id: int) -> dict:
        summary_fields = ("added_records", "added_files", "added_bytes")
        return {
            "commit_id": commit_id,
            "table_name": self.choice(
                ["orders_raw", "products_raw", "orders", "Orders_raw"]
            ),
            "committed_at": self.near_bound(),
            "commit_kind": self.maybe(self.choice(["append", "append", "replace"])),
            "summary": self.maybe(
                {name: self.maybe(self.randint(0, 3)) for name in summary_fields}
            ),
        }

    def event(self) -> dict:
        return {
            "event_id": self.randint(1, 2),
            "ts": self.maybe(self.choice(BOUNDARY_TIMES[:2])),
            "user_id": self.maybe(self.randint(1, 9)),
            "event_type": self.maybe(self.choice(["view", "View"])),
            "value": self.maybe(self.choice([1.5, float("inf"), float("nan")])),
            "props": self.maybe(self.choice(STRING_VALUES["name"])),
        }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _DataGenerator(seed)
    return {
        **{spec.raw_name: generator.raw_rows(spec) for spec in CAPTURED_TABLES},
        "change_messages": generator.broker_log(generator.flat_message, 1000),
        "change_envelopes": generator.broker_log(generator.envelope, 200),
        "orders_dump": [
            generator.image(ORDERS) | {"id": n, "total_cents": 100}
            for n in range(5, 130)
        ],
        "table_commits": [generator.commit(commit_id) for commit_id in range(150)],
        "events": [generator.event() for _ in range(300)],
        **{
            f"{spec.name}_dump": [
                generator.image(spec) | {"id": EXTREME_KEYS.get(n, n)}
                for n in range(-3, KEY_COUNTS[spec], 2)
            ]
            for spec in (CUSTOMERS, PRODUCTS, ORDER_ITEMS)
        },
    }


def write_edge_case_shop(data_dir: Path, seed: int) -> str:
    return write_shop(data_dir, **generate_edge_case_tables(seed))
