from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderstrata.functions import rules, times
from orderstrata.functions.decimals import safe_divide
from orderstrata.schemas import MONEY


def evaluate(spark, schema: str, expression, inputs: list) -> list:
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


@pytest.mark.parametrize(
    "rule, cases",
    [
        (
            rules.category_name,
            {
                "办公用品": "OFFICE",
                "电子产品": "ELECTRONICS",
                " 电子产品": "OTHER",
                None: "OTHER",
            },
        ),
        (rules.category_code, {"办公用品": "OTHER", "服装鞋帽": "CLOTH", "": "OTHER"}),
        (
            rules.status_description,
            {"SHIPPED": "已发货", "shipped": "未知状态", None: "未知状态"},
        ),
        (
            rules.status_code,
            {"PENDING": 1, "COMPLETED": 2, "SHIPPED": 3, "CANCELLED": 4, "REFUNDED": 0},
        ),
        (
            rules.city_tier,
            {"深圳": "一线城市", "重庆": "新一线城市", "": "其他城市", None: "未知"},
        ),
        (
            rules.city_level,
            {"深圳": "一线", "成都": "新一线", "重庆": "其他", None: "其他"},
        ),
        (rules.province, {"广州": "广东省", "南京": "其他省份"}),
        (
            rules.phone_carrier,
            {"139": "中国移动", "1890": "中国联通", "153x": "中国电信"},
        ),
        (rules.phone_carrier, {" 138": "其他", None: "其他"}),
        (
            rules.email_domain,
            {"a@b@c": "b@c", "plain": "plain", "tail@": "", None: None},
        ),
    ],
)
def test_text_rules(spark, rule, cases):
    assert evaluate(spark, "value string", rule("value"), list(cases)) == list(
        cases.values()
    )


def test_amount_format_has_two_decimals_and_no_thousands_separator(spark):
    formatted = evaluate(
        spark,
        "value decimal(10,2)",
        rules.amount_in_yuan("value"),
        [Decimal(12999), Decimal("0.5")],
    )
    assert formatted == ["¥12999.00", "¥0.50"]


def test_growth_and_latency_grades_at_boundary_values(spark):
    rates = [*map(Decimal, ["0.1001", "0.1", "0.05", "0"]), None]
    levels = evaluate(spark, "value decimal(9,4)", rules.growth_level("value"), rates)
    assert levels == ["高增长", "中增长", "低增长", "负增长", "负增长"]
    grades = evaluate(
        spark,
        "value double",
        rules.latency_grade(F.col("value")),
        [-1.0, 4.99, 5.0, 10.0, None],
    )
    assert grades == ["优秀", "优秀", "良好", "需要优化", None]


def test_safe_divide_rounds_half_up_without_double_rounding(spark):
    inputs = [
        (Decimal("0.01"), 2),
        (Decimal("-0.01"), 2),
        (Decimal("4999.99"), 1_000_000),
        (Decimal(1), 0),
    ]
    means = evaluate(
        spark,
        "amount decimal(20,2), orders long",
        safe_divide("amount", "orders", MONEY),
        inputs,
    )
    assert means == [Decimal("0.01"), Decimal("-0.01"), Decimal("0.00"), None]


def test_whole_days_between_truncates_toward_zero(spark):
    start = datetime(2024, 1, 1, 23)
    ends = [
        datetime(2024, 1, 2, 1),
        datetime(2024, 1, 2, 23),
        datetime(2023, 12, 31, 1),
        None,
    ]
    pairs = [(start, end) for end in ends]
    days = evaluate(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        times.whole_days_between("a", "b"),
        pairs,
    )
    assert days == [0, 1, -1, None]


def test_timestamp_in_session_time_zone_dst_gap_is_not_shifted(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 5, 999_000)
    expressions = F.struct(
        times.format_timestamp("t"),
        times.time_of_day("t"),
        times.hour_start("t"),
        times.month_key("t"),
        times.epoch_micros("t"),
        times.is_weekend("t"),
        times.in_date_range("t", date(2024, 3, 10), date(2024, 3, 10)),
    )
    assert evaluate(spark, "t timestamp_ntz", expressions, [dst_gap_time, None]) == [
        (
            "2024-03-10 02:30:05",
            "02:30:05",
            datetime(2024, 3, 10, 2),
            "2024-03",
            1710037805999000,
            True,
            True,
        ),
        (None, None, None, None, None, False, None),
    ]
