"""The summary layer (DWS) and the business metrics derived from it (ADS).

The warehouse has two designs for these layers. The *layered* design materializes each layer, counts every order and
rounds averages to cents. The *lake* design defines the layers as views, counts only valid orders from known buyers and
leaves averages unrounded.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstrata.functions import rules, times
from orderstrata.functions.decimals import money_sum, safe_divide
from orderstrata.schemas import GROWTH, METRICS, MONEY, SHARE, SUMMARY


def aggregate_sales_per_buyer(
    orders: DataFrame,
    users: DataFrame,
    group_columns: Sequence[str],
    how: str,
    *extra_aggs: Column
) -> DataFrame:
    """Aggregate ``order_count`` and ``revenue`` by buyer and ``group_columns``, then join the buyer's attributes.

    Pre-aggregating avoids join skew: even a buyer with a third of all orders contributes only one row per group.
    Counting these rows gives the distinct buyer count.
    """
    measures = [
        F.count("*").alias("order_count"),
        F.sum("total_amount").alias("revenue"),
        *extra_aggs,
    ]
    return (
        orders.groupBy("user_id", *group_columns)
        .agg(*measures)
        .join(users, "user_id", how)
    )


def aggregate_total_sales(
    buyer_sales: DataFrame, group_columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Roll up the output of ``aggregate_sales_per_buyer``.

    ``unique_users`` is exact if ``group_columns`` includes the order columns used in that aggregation.
    """
    return buyer_sales.groupBy(*group_columns).agg(
        F.sum("order_count").alias("order_count"),
        money_sum("revenue").alias("revenue"),
        F.count("user_id").alias("unique_users"),
        *extra_aggs,
    )


def compute_summary_totals(
    orders: DataFrame, users: DataFrame, how: str, stamp: str | None = None
) -> DataFrame:
    """Compute the summary measures in a form that is additive across disjoint sets of buyers.

    ``how="left"`` keeps orders from unknown buyers under a null city level; ``"inner"`` drops them.
    ``stamp`` names the order timestamp column whose maximum becomes ``stat_time``.
    """
    buyer_sales = aggregate_sales_per_buyer(
        orders.withColumnRenamed("order_date", "stat_date"),
        users.select("user_id", "city_level"),
        ["stat_date", "product_category_code"],
        how,
        F.count("total_amount").alias("priced_orders"),
        F.count_if("is_weekend").alias("weekend_orders"),
        F.max(stamp or F.lit(None)).alias("stat_time"),
    )
    return aggregate_total_sales(
        buyer_sales,
        SUMMARY.key,
        F.sum("priced_orders").alias("priced_orders"),
        F.sum("weekend_orders").alias("weekend_orders"),
        F.max("stat_time").alias("stat_time"),
    )


def build_layered_summary(
    totals: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Add the layered design's amount and timestamp columns to the output of ``compute_summary_totals``."""
    return totals.withColumns(
        {
            "total_amount": F.expr("IF(priced_orders > 0, revenue, NULL)"),
            "avg_amount": safe_divide("revenue", "priced_orders", MONEY),
            "stat_time": times.processing_time(as_of),
        }
    )


def build_lake_summary(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Build the lake design's summary from its detail rows."""
    amount_columns = {
        "total_amount": F.col("revenue"),
        "avg_amount": F.expr("try_divide(double(revenue), priced_orders)"),
    }
    totals = compute_summary_totals(orders, users, "inner", stamp="dwd_insert_time")
    return totals.withColumns(amount_columns).selectExpr(*SUMMARY.columns)


def compute_layered_metrics(
    summary: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Compute the layered design's metrics. This design does not compare dates, so the growth rate is always 0."""
    layered_columns = {
        "avg_order_value": safe_divide("sum_of_means", "means", MONEY),
        "growth_rate": F.lit(0).cast(SHARE),
        "create_time": times.processing_time(as_of),
    }
    return (
        _aggregate_daily_metrics(summary)
        .withColumns(layered_columns)
        .selectExpr(*METRICS.columns)
    )


def compute_lake_metrics(summary: DataFrame) -> DataFrame:
    """Compute the lake design's metrics."""
    daily_metrics = _aggregate_daily_metrics(summary).withColumn(
        "avg_order_value", F.try_divide("sum_of_means", "means")
    )
    return with_growth(daily_metrics).selectExpr(*METRICS.columns)


def _aggregate_daily_metrics(summary: DataFrame) -> DataFrame:
    """Roll up categories into one row per date and city level.

    The metrics are defined on the summary rather than on orders: average order value weights all categories equally,
    and user penetration counts a buyer once per category.
    """
    daily_metrics = summary.groupBy(
        F.col("stat_date").alias("metric_date"), "city_level"
    ).agg(
        F.sum("order_count").alias("total_orders"),
        money_sum("total_amount").alias("total_revenue"),
        F.sum("avg_amount").alias("sum_of_means"),
        F.count("avg_amount").alias("means"),
        F.expr(
            "min_by(product_category_code, struct(-order_count, product_category_code)) AS top_category"
        ),
        F.sum("weekend_orders").alias("weekend_orders"),
        F.sum("unique_users").alias("unique_users"),
        F.max("stat_time").alias("create_time"),
    )
    return daily_metrics.withColumns(
        {
            "weekend_ratio": safe_divide("weekend_orders", "total_orders", SHARE),
            "user_penetration": safe_divide("unique_users", "total_orders", SHARE),
        }
    )


def with_growth(daily_metrics: DataFrame) -> DataFrame:
    """Compute ``total_revenue`` growth relative to the previous available date for each city level.

    Adds ``previous_date``, ``growth_rate`` and ``growth_level``. The growth level is derived from the unrounded rate.
    Each window partition has one row per date, so its size is bounded by the number of dates.
    """
    date_window = Window.partitionBy("city_level").orderBy(
        F.asc_nulls_first("metric_date")
    )
    lag_columns = {
        "previous_date": F.lag("metric_date").over(date_window),
        "_base": F.lag(F.expr("nvl2(metric_date, total_revenue, NULL)")).over(
            date_window
        ),
    }
    return (
        daily_metrics.withColumns(lag_columns)
        .withColumn("_rate", F.expr("try_divide(total_revenue - _base, _base)"))
        .withColumns(
            {
                "growth_rate": F.col("_rate").cast(GROWTH),
                "growth_level": rules.growth_level("_rate"),
            }
        )
        .drop("_base", "_rate")
    )
