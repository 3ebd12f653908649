"""Wide orders: cleaned orders enriched with buyer attributes, and the serving rows derived from them."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstrata.functions import rules, times
from orderstrata.operators.joins import salted_join


def wide_orders(
    clean_orders: DataFrame,
    users: DataFrame,
    as_of: datetime | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Left join orders to users, which must be unique by ID. Orders without a known buyer get placeholder values.

    If ``users`` has a ``seq`` column, it is kept as ``user_seq``. If given, ``like`` is sampled instead of the orders
    to detect skewed join keys.
    """
    buyers = users.selectExpr(
        "user_id",
        *rules.USER_PLACEHOLDERS,
        "register_time AS user_register_time",
        *(["seq AS user_seq"] if "seq" in users.columns else []),
    )
    joined = salted_join(
        clean_orders, buyers, "user_id", "left", spread_by="order_id", like=like
    )
    filled_columns = {
        name: F.coalesce(name, F.lit(placeholder))
        for name, placeholder in rules.USER_PLACEHOLDERS.items()
    }
    return joined.withColumns(
        {
            **filled_columns,
            "user_city_tier": rules.city_tier("city"),
            "join_time": times.processing_time(as_of),
        }
    )


def to_serving_rows(wide_orders: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Add the serving table's audit columns: ``processed_time`` (join time) and ``updated_at`` (write time)."""
    return wide_orders.withColumns(
        {
            "processed_time": F.col("join_time"),
            "updated_at": times.processing_time(as_of),
        }
    )
