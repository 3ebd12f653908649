"""The detail layer (DWD): raw rows with trimmed names and derived codes.

Each function adds derived columns and passes through all other input columns, such as the log position.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstrata.functions import rules, times


def clean_orders(orders: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Filter to valid orders and add the display labels used by the serving pipeline."""
    return orders.filter(rules.is_valid_order()).withColumns(
        {
            "product_name": F.trim("product_name"),
            "product_category_normalized": rules.category_name("product_category"),
            "total_amount_yuan": rules.amount_in_yuan("total_amount"),
            "order_status_desc": rules.status_description("order_status"),
            "order_date": times.date_key("order_time"),
            "order_hour": F.hour("order_time"),
            "etl_time": times.processing_time(as_of),
        }
    )


def coded_orders(orders: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Enrich all orders, including invalid ones, with the codes that the analytical layers group by."""
    return orders.withColumns(
        {
            "product_name": F.trim("product_name"),
            "product_category_code": rules.category_code("product_category"),
            "order_status_code": rules.status_code("order_status"),
            "order_date": times.date_key("order_time"),
            "order_hour": F.hour("order_time"),
            "is_weekend": times.is_weekend("order_time"),
            "dwd_insert_time": times.processing_time(as_of),
        }
    )


def coded_users(users: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Enrich all users with the attributes that the analytical layers group by."""
    now = times.processing_time(as_of)
    return users.withColumns(
        {
            "email_domain": rules.email_domain("email"),
            "phone_carrier": rules.phone_carrier("phone"),
            "city_level": rules.city_level("city"),
            "province": rules.province("city"),
            "register_date": times.date_key("register_time"),
            "user_age_days": times.whole_days_between("register_time", now),
            "dwd_insert_time": now,
        }
    )
