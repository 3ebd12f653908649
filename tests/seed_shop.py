"""Input row builders and a seed dataset of five users and five orders with hand-computed expected results.

All people and contact details are synthetic test data.
"""

import json
from datetime import datetime
from decimal import Decimal

NOON = datetime(2024, 1, 15, 12)
MORNING = datetime(2024, 1, 15, 10)


def order(order_id: int, user_id: int = 1, amount: str = "10.00", **overrides) -> dict:
    return {
        "order_id": order_id,
        "user_id": user_id,
        "product_name": "lamp",
        "product_category": "家居用品",
        "quantity": 1,
        "unit_price": Decimal(amount),
        "total_amount": Decimal(amount),
        "order_status": "PENDING",
        "order_time": MORNING,
        "updated_at": MORNING,
    } | overrides


def user(user_id: int, city: str | None = "北京", **overrides) -> dict:
    return {
        "user_id": user_id,
        "username": f"user {user_id}",
        "email": f"{user_id}@shop.example",
        "phone": f"138{user_id:08d}",
        "city": city,
        "register_time": datetime(2024, 1, 1),
        "updated_at": datetime(2024, 1, 1),
    } | overrides


def make_change(seq: int, op: str, row: dict, timestamp: datetime = MORNING) -> dict:
    return {
        "seq": seq,
        "op": op,
        "change_time": timestamp,
        "arrival_time": timestamp,
    } | row


def record(seq: int, value: dict | str | None) -> dict:
    payload = json.dumps(value) if isinstance(value, dict) else value
    return {
        "seq": seq,
        "shard": 0,
        "append_time": MORNING,
        "record_key": None,
        "record_value": payload,
    }


USERS = [
    user(1),
    user(2, "上海"),
    user(3, "广州", phone="136"),
    user(4, "深圳", phone=None),
    user(5, "杭州"),
]
ORDERS = [
    order(11, 1, "6000.00", product_category="电子产品"),
    order(12, 2, "13000.01", product_category="电子产品"),
    order(13, 3, "600.00", product_category="服装鞋帽"),
    order(14, 1, "300.00"),
    order(15, 4, "80.00", product_category="办公用品"),
]
