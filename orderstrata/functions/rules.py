"""Business rules for validating orders and mapping raw values to reporting codes.

The serving chain and the analytical layers intentionally use different mappings: office supplies and Chongqing
are mapped explicitly in the serving chain but get the fallback value in the analytical layers.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Vocabulary:
    """Exact-match lookup from strings to codes. Nulls and unmatched values map to ``fallback``."""

    codes: Mapping[str, str | int]
    fallback: str | int

    def __call__(self, value: Column | str) -> Column:
        lookup_map = F.create_map(
            *[F.lit(item) for pair in self.codes.items() for item in pair]
        )
        return F.coalesce(F.try_element_at(lookup_map, value), F.lit(self.fallback))


# Cities by tier, spelled as in the source database.
FIRST_TIER_CITIES = ("北京", "上海", "广州", "深圳")
NEW_FIRST_TIER_CITIES = ("杭州", "南京", "武汉", "成都")

# Label mappings for the serving chain.
category_name = Vocabulary(
    {
        "电子产品": "ELECTRONICS",
        "服装鞋帽": "CLOTHING",
        "家居用品": "HOME",
        "办公用品": "OFFICE",
    },
    "OTHER",
)
status_description = Vocabulary(
    {
        "PENDING": "待处理",
        "COMPLETED": "已完成",
        "SHIPPED": "已发货",
        "CANCELLED": "已取消",
    },
    "未知状态",
)
known_city_tier = Vocabulary(
    dict.fromkeys(FIRST_TIER_CITIES, "一线城市")
    | dict.fromkeys((*NEW_FIRST_TIER_CITIES, "重庆"), "新一线城市"),
    "其他城市",
)
UNKNOWN_CITY_TIER = "未知"

# Code mappings for the analytical layers.
category_code = Vocabulary(
    {"电子产品": "ELEC", "服装鞋帽": "CLOTH", "家居用品": "HOME"}, "OTHER"
)
status_code = Vocabulary(
    {"PENDING": 1, "COMPLETED": 2, "SHIPPED": 3, "CANCELLED": 4}, 0
)
city_level = Vocabulary(
    dict.fromkeys(FIRST_TIER_CITIES, "一线")
    | dict.fromkeys(NEW_FIRST_TIER_CITIES, "新一线"),
    "其他",
)
province = Vocabulary(
    {
        "北京": "北京市",
        "上海": "上海市",
        "广州": "广东省",
        "深圳": "广东省",
        "杭州": "浙江省",
    },
    "其他省份",
)
prefix_carrier = Vocabulary(
    {
        "138": "中国移动",
        "139": "中国移动",
        "188": "中国联通",
        "189": "中国联通",
        "133": "中国电信",
        "153": "中国电信",
    },
    "其他",
)

# Default values for missing user fields in the wide order table.
USER_PLACEHOLDERS = {
    "username": "Unknown User",
    "email": "unknown@example.com",
    "phone": "00000000000",
    "city": "Unknown City",
}


def is_valid_order() -> Column:
    """Return whether an order has an order ID, a user ID and a positive amount. The result is never null."""
    return F.expr(
        "order_id IS NOT NULL AND user_id IS NOT NULL AND total_amount IS NOT NULL AND total_amount > 0"
    )


def city_tier(city: str) -> Column:
    """Map a city to its tier. Unlike ``city_level``, this distinguishes null cities from unmapped ones."""
    return F.nvl2(city, known_city_tier(city), F.lit(UNKNOWN_CITY_TIER))


def phone_prefix(phone: str) -> Column:
    return F.substring(phone, 1, 3)


def phone_carrier(phone: str) -> Column:
    return prefix_carrier(phone_prefix(phone))


def email_domain(email: str) -> Column:
    """Return the substring after the first ``@``, or the whole string if there is none."""
    return F.substr(email, F.instr(email, "@") + 1)


def amount_in_yuan(amount: str) -> Column:
    """Format an amount for display, such as ¥12999.00."""
    return F.concat(F.lit("¥"), F.col(amount).cast("string"))


def growth_level(rate: str) -> Column:
    """Classify a growth rate as high, medium, low or negative. Zero and null rates are classified as negative."""
    return F.expr(
        f"CASE WHEN {rate} > 0.1 THEN '高增长' WHEN {rate} > 0.05 THEN '中增长' "
        f"WHEN {rate} > 0 THEN '低增长' ELSE '负增长' END"
    )


# Latency grades, and the exclusive upper bounds in seconds for the first two.
EXCELLENT = "优秀"
GOOD = "良好"
SLOW = "需要优化"
EXCELLENT_BELOW_SECONDS = 5
GOOD_BELOW_SECONDS = 10


def latency_grade(seconds: Column) -> Column:
    """Return the grade for a latency in seconds, or null if the latency is null."""
    return (
        F.when(seconds < EXCELLENT_BELOW_SECONDS, EXCELLENT)
        .when(seconds < GOOD_BELOW_SECONDS, GOOD)
        .when(seconds.isNotNull(), SLOW)
    )
