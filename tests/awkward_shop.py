"""A small randomized shop dataset covering the edge cases that the inputs allow.

Commit times are out of order with log positions, timestamps fall exactly on query boundaries, ops and codes are
unknown, amounts tie, ids are negative, and one hot order and one hot user each account for a third of the changes.
All names, contact details and malformed JSON here are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from orderstrata.functions.times import EPOCH
from orderstrata.sources.shop import INPUT_SCHEMAS

STREAMED_TABLES = (
    "order_changes",
    "user_changes",
    "order_topic",
    "user_topic",
    "capture_feed",
)

_BOUNDARY_TIME_STRINGS = """2023-11-11 2023-12-16 2023-12-16T12 2024-01-01 2024-01-08 2024-01-08T12 2024-01-13T12 2024-01-14T12
    2024-01-14T13 2024-01-15 2024-01-15T12 2024-03-10T02:30"""
_BOUNDARY_TIMES = [
    datetime.fromisoformat(text) for text in _BOUNDARY_TIME_STRINGS.split()
]
_CATEGORIES = [
    "电子产品",
    "电子产品",
    "服装鞋帽",
    "家居用品",
    "办公用品",
    " 电子产品",
    "",
    None,
]
_ORDER_IDS = [-7, 0, 2**62, *range(2**33, 2**33 + 70)]
_USER_IDS = [-3, 0, *range(2**32, 2**32 + 18)]
_AMOUNTS = [
    Decimal(text)
    for text in "-5.25 0.00 0.01 10.00 10.00 10.00 10.01 75.00 1234.56 99999999.99".split()
]
_MALFORMED_JSON = [
    "",
    " ",
    "ping",
    "null",
    "[]",
    "7",
    '{"order_id":1',
    '{"user_id":1} trailing',
    "{'user_id':1}",
]
_TYPE_MISMATCHES = [
    {"quantity": "2"},
    {"quantity": 2.5},
    {"quantity": 2**31},
    {"user_id": True},
    {"product_name": 5, "phone": 13800000000},
    {"order_status": {"code": 1}, "city": ["北京"]},
    {"total_amount": False},
    {"total_amount": 1e9},
    {"updated_at": "2024-02-30 00:00:00"},
    {"updated_at": "2024-01-01T00:00:00"},
]


class EdgeCaseShop:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        choice = self.random.choice
        sample = self.random.sample
        self.tables = {
            "source_orders": [
                self.order(order_id) for order_id in sample(_ORDER_IDS, 40)
            ],
            "source_users": [self.user(user_id) for user_id in sample(_USER_IDS, 10)],
            "early_lake_orders": [
                self.early(self.order(key))
                for key in [*sample(_ORDER_IDS, 30), *range(1, 20)]
            ],
            "early_lake_users": [
                self.early(self.user(key))
                for key in [*sample(_USER_IDS, 10), *range(1, 12)]
            ],
            "order_writes": [
                self.write(write_id) for write_id in sample(range(1000), 200)
            ],
            "order_topic": self.topic("order_id", self.order, _ORDER_IDS, 300),
            "user_topic": self.topic("user_id", self.user, _USER_IDS[:-3], 80),
            "capture_feed": self.repeated(
                [{"seq": seq, "body": self.envelope()} for seq in range(150)]
            ),
        }
        self.tables["order_changes"] = self.changes(
            "order_id", self.order, _ORDER_IDS, "source_orders", 450
        )
        self.tables["user_changes"] = self.changes(
            "user_id", self.user, _USER_IDS[:-3], "source_users", 70
        )
        self.tables["order_changes"] += self.regular_lifecycles()
        self.tables["serving_orders"] = [
            self.served(choice([order, self.order(order["order_id"] - 1000)]))
            for order in self.tables["source_orders"]
        ]
        for rows in self.tables.values():
            self.random.shuffle(rows)

    def deliver(
        self, folder: Path, part: int = 0, num_parts: int = 1, streamed=STREAMED_TABLES
    ) -> Path:
        """Write one of ``num_parts`` splits of each streamed table. Other tables are written in full with part 0."""
        for name, rows in self.tables.items():
            if name in streamed or part == 0:
                write_table(
                    folder,
                    name,
                    rows[part::num_parts] if name in streamed else rows,
                    part,
                )
        return folder

    def time(self) -> datetime:
        offset_ms = self.random.choice(
            [0, 0, -1, 1, self.random.randrange(-(10**8), 10**8)]
        )
        return self.random.choice(_BOUNDARY_TIMES) + timedelta(milliseconds=offset_ms)

    def maybe(self, value, null_rate: float = 0.1):
        return None if self.random.random() < null_rate else value

    def hot(self, ids: list[int]) -> int:
        return ids[5] if self.random.random() < 1 / 3 else self.random.choice(ids)

    def order(self, order_id: int | None) -> dict:
        choice = self.random.choice
        return {
            "order_id": order_id,
            "user_id": self.hot(_USER_IDS),
            "product_name": choice(
                ["cup", " cup  ", "\tcup　", 'a "b"\nc\\', "", "😀" * 200]
            ),
            "product_category": choice(_CATEGORIES),
            "quantity": choice([1, 3, 0, -1, 2**31 - 1]),
            "unit_price": choice(_AMOUNTS),
            "total_amount": choice(
                [*_AMOUNTS, *[Decimal(self.random.randrange(9000)).scaleb(-2)] * 5]
            ),
            "order_status": choice(
                [
                    *["PENDING"] * 4,
                    *["SHIPPED", "COMPLETED"] * 2,
                    "CANCELLED",
                    "pending",
                    "",
                    None,
                ]
            ),
            "order_time": self.maybe(
                choice([self.time(), self.time(), datetime(2024, 1, 15, 9)])
            ),
            "updated_at": self.maybe(self.time()),
        }

    def user(self, user_id: int | None) -> dict:
        choice = self.random.choice
        return {
            "user_id": user_id,
            "username": choice(["张三", " li ", ""]),
            "email": choice(
                ["a@x.example", "a@b@c.example", "plain", "tail@", "", None]
            ),
            "phone": choice(
                ["13800000000", "18900000000", "15300000000", " 138", "13", "", None]
            ),
            "city": choice(
                [
                    "北京",
                    "深圳",
                    "上海",
                    "杭州",
                    "成都",
                    "重庆",
                    "西安",
                    "北京 ",
                    "",
                    None,
                ]
            ),
            "register_time": self.maybe(self.time()),
            "updated_at": self.maybe(self.time()),
        }

    def repeated(self, rows: list[dict]) -> list[dict]:
        return (
            rows
            + self.random.choices(rows, k=len(rows) // 5)
            + [rows[3]] * (len(rows) // 4)
        )

    def changes(
        self, key: str, make_row, ids: list[int], snapshot_table: str, count: int
    ) -> list[dict]:
        state = {row[key]: row for row in self.tables[snapshot_table]}
        changes = []
        for seq in sorted(self.random.sample(range(1, 2**40), count)):
            new_row = make_row(self.hot(ids))
            old_row = self.maybe(state.get(new_row[key])) or make_row(new_row[key])
            op = self.random.choice("cccuuuuuuuddxD")
            updated_columns = self.random.sample(
                list(new_row), self.random.randrange(5)
            )
            row = {
                "u": old_row | {name: new_row[name] for name in updated_columns},
                "d": old_row,
            }.get(op, new_row)
            state[row[key]] = row
            times = {"change_time": self.time(), "arrival_time": self.time()}
            changes.append(
                {
                    "seq": seq,
                    "op": op,
                    **times,
                    **row,
                    "old_row": self.maybe(old_row) if op == "u" else None,
                }
            )
        return self.repeated(changes)

    def regular_lifecycles(self) -> list[dict]:
        steps = [
            ("c", "PENDING"),
            ("u", "PENDING"),
            ("u", "SHIPPED"),
            ("u", "SHIPPED"),
            ("u", "COMPLETED"),
        ]
        return [
            {
                "seq": 2**41 + 10 * index + step,
                "op": op,
                "change_time": self.time(),
                "arrival_time": self.time(),
            }
            | self.order(order_id)
            | {"order_status": self.maybe(status, 0.05)}
            for index, order_id in enumerate(self.hot(_ORDER_IDS) for _ in range(12))
            for step, (op, status) in enumerate(steps)
        ]

    def early(self, row: dict) -> dict:
        key, *value_columns = row
        layer = self.random.choice(
            ["ODS", "ODS", None, "DWD", "DWD", "ods", " ODS", ""]
        )
        values = {name: self.maybe(row[name]) for name in value_columns}
        return {
            key: row[key],
            **values,
            "data_layer": layer,
            "process_time": self.maybe(self.time()),
            "data_version": 0,
        }

    def served(self, order: dict) -> dict:
        user = self.user(order["user_id"])
        delay = timedelta(
            milliseconds=self.random.choice(
                [-5, 0, 1, 4994, 4995, 9995, 3_599_999, 3_600_000]
            )
        )
        processed_time = self.maybe((order["order_time"] or self.time()) + delay, 0.05)
        return (
            user
            | order
            | {
                "user_register_time": user["register_time"],
                "processed_time": processed_time,
            }
        )

    def damaged(self, fields: dict, omitted: float = 0.02) -> dict:
        fields = {
            name: self.maybe(value, 0.02)
            for name, value in fields.items()
            if self.random.random() > omitted
        }
        long_strings = {
            "product_name": self.random.choice(["x" * 201, "x" * 200 + " "]),
            "city": "市" * 51,
        }
        extra_fields = {
            "USER_ID": "other case",
            "nested": {"user_id": "x", "list": [1, None]},
        }
        return fields | self.random.choice(
            [
                *[{}] * 7,
                long_strings,
                extra_fields,
                self.random.choice(_TYPE_MISMATCHES),
            ]
        )

    def as_json(self, value: dict, serializer) -> str | None:
        if self.random.random() < 0.08:
            return self.random.choice(_MALFORMED_JSON)
        return self.maybe(
            json.dumps(
                value, default=serializer, ensure_ascii=self.random.random() < 0.5
            )
        )

    def topic(self, key: str, make_row, ids: list[int], count: int) -> list[dict]:
        records = []
        for seq in range(count):
            row = make_row(self.hot(ids))
            record_key = self.maybe(json.dumps({key: row[key]}))
            record_value = self.as_json(self.damaged(row), _serialize_topic_value)
            metadata = {"seq": seq, "shard": seq % 4, "append_time": self.time()}
            records.append(
                metadata | {"record_key": record_key, "record_value": record_value}
            )
        return self.repeated(records)

    def write(self, write_id: int) -> dict:
        kind = self.random.choice([*["insert", "update"] * 5, "INSERT"])
        fields = self.damaged(
            self.order(None), omitted=0.08 if kind == "insert" else 0.75
        )
        return {
            "write_id": write_id,
            "kind": kind,
            "write_time": self.time(),
            "order_id": self.maybe(self.hot(_ORDER_IDS)),
            "payload": self.as_json(fields, _serialize_topic_value),
        }

    def envelope(self) -> str | None:
        choice = self.random.choice
        table, make_row = choice(
            [("orders", self.order), ("users", self.user)] * 4
            + [("coupons", self.user)]
        )
        images = {
            image: self.maybe(self.damaged(make_row(choice(_USER_IDS))))
            for image in ("before", "after")
        }
        envelope = {
            **images,
            "source": {"table": table},
            "op": choice("rcuuddm"),
            "ts_ms": 1704067200123,
        }
        invalid_fields = [
            {"source": "orders"},
            {"after": "text"},
            {"ts_ms": "1"},
            {"ts_ms": 1.5},
            {"op": None},
        ]
        return self.as_json(
            envelope | choice([{}] * 12 + invalid_fields), _serialize_image_value
        )


def _serialize_topic_value(value: Decimal | datetime):
    if isinstance(value, Decimal):
        return float(value)
    return value.isoformat(" ", "milliseconds").removesuffix(".000")


def _serialize_image_value(value: Decimal | datetime):
    return (
        str(value)
        if isinstance(value, Decimal)
        else (value - EPOCH) // timedelta(microseconds=1) + 999
    )


def write_table(folder: Path, name: str, rows: list[dict], part: int = 0) -> None:
    """Atomically add a Parquet file to an input table, so that a running stream never reads a partial file."""
    table_folder = folder / f"{name}.parquet"
    table_folder.mkdir(parents=True, exist_ok=True)
    temp_path = table_folder / f"_part-{part}"
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[name])), temp_path
    )
    temp_path.rename(table_folder / f"part-{part}.parquet")


def write_shop(folder: Path, **tables: list[dict]) -> Path:
    """Write a shop dataset with the given tables, leaving the other input tables empty."""
    for name in INPUT_SCHEMAS:
        write_table(folder, name, tables.get(name, []))
    return folder
