"""Explicit schemas for the inputs and every persisted layer. The warehouse never uses schema inference."""

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)
MONEY_SUM = DecimalType(20, 2)
SHARE = DecimalType(5, 4)
GROWTH = DecimalType(18, 4)
SECONDS = DecimalType(18, 2)

# Column names grouped by default data type. Dates are stored as yyyy-MM-dd strings.
_COLUMNS_BY_TYPE = {
    LongType(): """seq order_seq user_seq start_seq insert_seq batch order_id user_id write_id order_count
        priced_orders unique_users weekend_orders total_orders applied_writes user_count""",
    IntegerType(): """quantity shard order_hour order_status_code user_age_days daily_order_rank
        category_order_rank data_version""",
    MONEY: "unit_price total_amount avg_amount avg_order_value",
    MONEY_SUM: "revenue total_revenue total_spend",
    SHARE: "weekend_ratio growth_rate user_penetration",
    BooleanType(): "is_weekend is_deleted is_raised is_early has_moved",
    TimestampNTZType(): """order_time updated_at register_time user_register_time change_time arrival_time
        append_time write_time etl_time join_time processed_time process_time dwd_insert_time stat_time create_time
        pending_since due_time ended_time placed_time shipped_time completed_time window_start window_end
        change_hour""",
    StringType(): """op kind payload body record_key record_value product_name product_category
        product_category_normalized product_category_code top_category total_amount_yuan order_status
        order_status_desc username email email_domain phone phone_carrier city city_level user_city_tier province
        order_date register_date stat_date metric_date previous_date growth_level data_layer change_type route
        verdict refused_columns report_date""",
}
_TYPES = {
    name: data_type
    for data_type, names in _COLUMNS_BY_TYPE.items()
    for name in names.split()
}


def schema(names: str, **type_overrides: DataType) -> StructType:
    """Build a schema from space-separated column names; ``type_overrides`` extends or overrides the default types."""
    column_types = _TYPES | type_overrides
    return StructType([StructField(name, column_types[name]) for name in names.split()])


@dataclass(frozen=True)
class TableSpec:
    """The key columns and schema of a keyed table or log. If ``nullable_key`` is set, null is a valid key value."""

    key: tuple[str, ...]
    schema: StructType
    nullable_key: bool = False

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def value_columns(self) -> list[str]:
        return [name for name in self.columns if name not in self.key]

    @property
    def id(self) -> str:
        """The name of the key column. Requires a single-column key."""
        (name,) = self.key
        return name

    def plus(self, names: str) -> "TableSpec":
        return replace(self, schema=StructType([*self.schema, *schema(names)]))

    def only(self, *names: str) -> "TableSpec":
        return replace(
            self, schema=StructType([self.schema[name] for name in (*self.key, *names)])
        )


_ORDER_VALUES = """user_id product_name product_category quantity unit_price total_amount order_status order_time
    updated_at"""
_USER_VALUES = "username email phone city register_time updated_at"
_ORDER_CODES = (
    "product_category_code order_status_code order_date order_hour is_weekend"
)
_USER_CODES = (
    "email_domain phone_carrier city_level province register_date user_age_days"
)
_LAKE_METADATA = "data_layer process_time data_version"
_CHANGE_METADATA = "seq op change_time arrival_time"

ORDERS = TableSpec(("order_id",), schema(f"order_id {_ORDER_VALUES}"))
USERS = TableSpec(("user_id",), schema(f"user_id {_USER_VALUES}"))

ORDER_CHANGES = schema(
    f"{_CHANGE_METADATA} order_id {_ORDER_VALUES} old_row",
    old_row=schema(_ORDER_VALUES),
)
USER_CHANGES = schema(
    f"{_CHANGE_METADATA} user_id {_USER_VALUES} old_row", old_row=schema(_USER_VALUES)
)
ORDER_WRITES = schema("write_id kind write_time order_id payload")
ORDER_PAYLOAD = schema(_ORDER_VALUES)
TOPIC = schema("seq shard append_time record_key record_value")
CAPTURE_FEED = schema("seq body")
RECORDS = schema("seq record_key record_value")

# The serving chain: cleaned orders, wide orders and the serving table that applications read.
CLEAN_ORDERS = TableSpec(
    ORDERS.key,
    schema(
        """order_id user_id product_name product_category product_category_normalized quantity unit_price
        total_amount total_amount_yuan order_status order_status_desc order_time order_date order_hour updated_at
        etl_time"""
    ),
)
WIDE_ORDERS = TableSpec(
    ORDERS.key,
    schema(
        """order_id user_id username email phone city product_name product_category product_category_normalized
        quantity unit_price total_amount total_amount_yuan order_status order_status_desc order_time order_date
        order_hour user_register_time user_city_tier join_time"""
    ),
)
# A published wide order also records the order and user versions it was built from.
VERSIONED_WIDE_ORDERS = WIDE_ORDERS.plus("order_seq user_seq")
SERVING_ORDERS = TableSpec(
    ORDERS.key,
    schema(
        """order_id user_id username email phone city product_name product_category quantity unit_price
        total_amount order_status order_time user_register_time processed_time updated_at"""
    ),
)

# The analytical layers: detail (DWD), summary (DWS) and business metrics (ADS).
CODED_ORDERS = TableSpec(
    ORDERS.key,
    schema(
        """order_id user_id product_name product_category product_category_code quantity unit_price total_amount
        order_status order_status_code order_time order_date order_hour is_weekend updated_at dwd_insert_time"""
    ),
)
CODED_USERS = TableSpec(
    USERS.key,
    schema(
        """user_id username email email_domain phone phone_carrier city city_level province register_time
        register_date user_age_days updated_at dwd_insert_time"""
    ),
)
SUMMARY = TableSpec(
    ("stat_date", "city_level", "product_category_code"),
    schema(
        """stat_date city_level product_category_code order_count total_amount avg_amount unique_users
        weekend_orders stat_time""",
        total_amount=MONEY_SUM,
    ),
    nullable_key=True,
)
METRICS = TableSpec(
    ("metric_date", "city_level"),
    schema(
        """metric_date city_level total_orders total_revenue avg_order_value top_category weekend_ratio
        growth_rate user_penetration create_time"""
    ),
    nullable_key=True,
)

# The lake stores raw columns, derived columns and a layer tag in one table per entity.
IMPORTED_LAKE_ORDERS = ORDERS.plus(_LAKE_METADATA)
IMPORTED_LAKE_USERS = USERS.plus(_LAKE_METADATA)
LAKE_ORDERS = ORDERS.plus(f"{_ORDER_CODES} {_LAKE_METADATA}")
RANKED_LAKE_ORDERS = ORDERS.plus(
    f"{_ORDER_CODES} daily_order_rank category_order_rank {_LAKE_METADATA}"
)
LAKE_USERS = USERS.plus(f"{_USER_CODES} {_LAKE_METADATA}")
ORDER_RANKS = TableSpec(
    ("order_date", "order_id"),
    schema("order_date order_id daily_order_rank category_order_rank"),
    nullable_key=True,
)
