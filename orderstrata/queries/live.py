"""Figures and alerts that streaming jobs keep current."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderstrata.queries import RUN_CLOCK
from orderstrata.session import resolve_work_folder
from orderstrata.sources.shop import Shop
from orderstrata.streaming.lake import LeaderboardJob
from orderstrata.streaming.monitors import (
    HotBuyerJob,
    LatencyMonitorJob,
    RevenueLedgerJob,
)
from orderstrata.streaming.patterns import LifecycleJob, OverdueJob
from orderstrata.streaming.summaries import GrowthJob, SummaryTableJob


def stream_dws_summary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally maintain the summary of all current orders as orders and users are changed or deleted."""
    shop = Shop(spark, data_dir)
    return (
        SummaryTableJob(spark, resolve_work_folder(spark, target))
        .run(shop.live_orders(), shop.live_users())
        .read()
    )


def stream_ads_growth(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally update revenue and graded growth by date and city level, including the date after a changed one."""
    shop = Shop(spark, data_dir)
    return (
        GrowthJob(spark, resolve_work_folder(spark, target))
        .run(shop.live_orders(), shop.live_users())
        .table.read()
    )


def stream_top_orders(
    spark: SparkSession, data_dir: str, target: str | None = None, places: int = 10
) -> DataFrame:
    """Maintain the top N orders by amount per day and category. If one drops out, the next-ranked order moves up."""
    job = LeaderboardJob(spark, resolve_work_folder(spark, target), places).run(
        Shop(spark, data_dir).live_orders()
    )
    return job.table.read().select(
        "order_date",
        "product_category",
        "category_order_rank",
        "order_id",
        "user_id",
        "total_amount",
    )


def stream_revenue_deltas(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the revenue added and retracted, by change hour and order date."""
    job = RevenueLedgerJob(spark, resolve_work_folder(spark, target))
    return job.run(Shop(spark, data_dir).stream("order_changes")).table.read()


def stream_latency_monitor(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return latency grades and average latency of served orders over a one-hour window sliding every 15 minutes."""
    job = LatencyMonitorJob(spark, resolve_work_folder(spark, target))
    return job.run(Shop(spark, data_dir).stream("serving_orders")).table.read()


def stream_overdue_orders(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = RUN_CLOCK,
) -> DataFrame:
    """Return open and closed alerts for orders left pending for more than two days."""
    job = OverdueJob(spark, resolve_work_folder(spark, target), as_of)
    return job.run(Shop(spark, data_dir).stream("order_changes")).alerts()


def stream_lifecycle_matches(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return orders that went from pending to shipped to completed, with the timestamp of each step."""
    job = LifecycleJob(spark, resolve_work_folder(spark, target))
    return job.run(Shop(spark, data_dir).stream("order_changes")).table.read()


def approx_hot_buyers(
    spark: SparkSession, data_dir: str, target: str | None = None, share: float = 0.01
) -> DataFrame:
    """Return heavy hitters: buyers with at least ``share`` of the order stream, counted to within 0.1% of its size."""
    job = HotBuyerJob(spark, resolve_work_folder(spark, target))
    return job.run(Shop(spark, data_dir).stream("order_changes")).hot_buyers(share)
