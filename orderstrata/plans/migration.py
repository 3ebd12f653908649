"""Reconciliation checks for running the layered and lake architectures in parallel during migration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstrata.operators.joins import null_safe_join
from orderstrata.plans.detail import coded_orders, coded_users
from orderstrata.plans.lake import filter_detail_rows, build_order_lake, build_user_lake
from orderstrata.plans.summary import (
    compute_lake_metrics,
    build_lake_summary,
    compute_layered_metrics,
    build_layered_summary,
    compute_summary_totals,
)
from orderstrata.schemas import METRICS


def compute_layered_and_lake_metrics(
    orders: DataFrame, users: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Compute the layered and lake metrics from the same current orders and users."""
    layered_summary = build_layered_summary(
        compute_summary_totals(coded_orders(orders), coded_users(users), "left")
    )
    lake_summary = build_lake_summary(
        filter_detail_rows(build_order_lake(orders)),
        filter_detail_rows(build_user_lake(users)),
    )
    return compute_layered_metrics(layered_summary), compute_lake_metrics(lake_summary)


def compare_metrics(layered_metrics: DataFrame, lake_metrics: DataFrame) -> DataFrame:
    """Compare order count, revenue and top category across both architectures, with a ``verdict`` per metric row."""
    metrics_struct = (
        "struct(total_orders AS orders, total_revenue AS revenue, top_category)"
    )
    joined_metrics = null_safe_join(
        layered_metrics.selectExpr(*METRICS.key, f"{metrics_struct} AS layered"),
        lake_metrics.selectExpr(*METRICS.key, f"{metrics_struct} AS lake"),
        METRICS.key,
        "full",
    )
    metric_names = ("orders", "revenue", "top_category")
    sides = ("layered", "lake")
    value_exprs = [
        f"{side}.{name} AS {side}_{name}" for name in metric_names for side in sides
    ]
    verdict_sql = """CASE WHEN lake IS NULL THEN 'layered_only' WHEN layered IS NULL THEN 'lake_only'
        WHEN layered = lake THEN 'equal' ELSE 'different' END"""
    return joined_metrics.selectExpr(
        *METRICS.key, *value_exprs, f"{verdict_sql} AS verdict"
    )


def compare_row_counts(
    layered_metrics: DataFrame, lake_metrics: DataFrame
) -> DataFrame:
    """Compare metric row counts per date across both architectures."""
    tagged_rows = layered_metrics.selectExpr("metric_date", "true AS is_layered").union(
        lake_metrics.selectExpr("metric_date", "false")
    )
    return (
        tagged_rows.groupBy("metric_date")
        .agg(
            F.expr("count_if(is_layered) AS layered_rows"),
            F.expr("count_if(NOT is_layered) AS lake_rows"),
        )
        .withColumn("counts_match", F.expr("layered_rows = lake_rows"))
    )
