"""Approximate buyer counts from mergeable sketches, which avoid storing every buyer ID."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstrata.functions import times
from orderstrata.functions.decimals import money_sum
from orderstrata.plans.reports import PROFILE_DAYS
from orderstrata.plans.summary import aggregate_sales_per_buyer, aggregate_total_sales

# 2^14 HyperLogLog registers: at most 16 KB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14

# A Misra-Gries summary with this many counters undercounts by at most 0.1% of all rows.
HOT_KEY_COUNTERS = 1000


def build_daily_buyer_sketches(
    orders: DataFrame, users: DataFrame, user_columns: Sequence[str]
) -> DataFrame:
    """Aggregate exact order count, revenue and a ``buyers`` HyperLogLog sketch by date and ``user_columns``."""
    buyer_sales = aggregate_sales_per_buyer(
        orders.filter("order_time IS NOT NULL"), users, ["order_date"], "inner"
    )
    sketch = F.hll_sketch_agg("user_id", SKETCH_BITS).alias("buyers")
    return aggregate_total_sales(
        buyer_sales, ["order_date", *user_columns], sketch
    ).drop("unique_users")


def estimate_buyers_per_period(
    sketches: DataFrame, user_columns: Sequence[str]
) -> DataFrame:
    """Roll up daily sketches to order counts and estimated distinct buyers per day, week (from Monday) and month."""
    periods_expr = """inline(array(
        struct('day' AS grain, date(order_date) AS first_day),
        struct('week' AS grain, trunc(date(order_date), 'WEEK') AS first_day),
        struct('month' AS grain, trunc(date(order_date), 'MONTH') AS first_day)))"""
    return (
        sketches.selectExpr("*", periods_expr)
        .groupBy(
            "grain", times.date_key("first_day").alias("period_start"), *user_columns
        )
        .agg(
            F.sum("order_count").alias("order_count"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("unique_users"),
        )
    )


def estimate_rolling_buyers(
    sketches: DataFrame, user_columns: Sequence[str], days: int = PROFILE_DAYS
) -> DataFrame:
    """Compute rolling order count, spend and estimated buyers over each order date and the preceding ``days``."""
    return (
        sketches.selectExpr("*", f"explode(sequence(0, {days})) AS age")
        .groupBy(
            F.expr("string(date_add(date(order_date), age)) AS report_date"),
            *user_columns,
        )
        .agg(
            F.sum("order_count").alias("total_orders"),
            money_sum("revenue").alias("total_spend"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("user_count"),
            F.min("age").alias("days_since_order"),
        )
        .filter("days_since_order = 0")
        .drop("days_since_order")
    )


def merge_hot_keys(
    summary: DataFrame, batch: DataFrame, key: str, num_counters: int = HOT_KEY_COUNTERS
) -> DataFrame:
    """Merge ``batch`` into a Misra-Gries summary (Agarwal et al., Mergeable Summaries, PODS 2012).

    A summary has at most ``num_counters`` rows, each with a key, its ``estimated_rows`` and the ``total_rows`` seen.
    When all counters are in use, the minimum count is subtracted from each. Every unit subtracted discards
    ``num_counters`` rows with distinct keys, so estimates undercount by at most ``total_rows / num_counters``.
    """
    total_rows = (summary.agg(F.max("total_rows")).first()[0] or 0) + batch.count()
    top_keys = (
        batch.selectExpr(key, "1L AS estimated_rows")
        .unionByName(summary.select(key, "estimated_rows"))
        .groupBy(key)
        .agg(F.sum("estimated_rows").alias("counted"))
        .orderBy(F.desc("counted"), key)
        .limit(num_counters)
    )
    decrement_expr = f"IF(count(*) OVER () = {num_counters}, min(counted) OVER (), 0)"
    return top_keys.selectExpr(
        key,
        f"counted - {decrement_expr} AS estimated_rows",
        f"{total_rows}L AS total_rows",
    )


def find_hot_keys(
    summary: DataFrame, min_share: float, num_counters: int = HOT_KEY_COUNTERS
) -> DataFrame:
    """Return the keys that may account for at least ``min_share`` of all rows, with no false negatives."""
    return summary.filter(
        f"estimated_rows * {num_counters} + total_rows >= {min_share} * {num_counters} * total_rows"
    )
