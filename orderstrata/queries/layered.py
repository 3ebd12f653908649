"""Queries for the layered architecture, which persists the detail, summary and metrics layers as JSON logs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderstrata.queries import RUN_CLOCK
from orderstrata.session import resolve_work_folder
from orderstrata.sources.shop import Shop
from orderstrata.streaming.chains import MetricsChain, SummaryChain
from orderstrata.streaming.detail import CODE_ORDERS, CODE_USERS, DetailJob


def layered_dwd_orders(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = RUN_CLOCK,
) -> DataFrame:
    """Add code columns to every parseable record in the order topic, valid or not, and return the resulting log."""
    job = DetailJob(spark, resolve_work_folder(spark, target), CODE_ORDERS, as_of)
    return job.run(Shop(spark, data_dir).stream("order_topic")).log.values()


def layered_dwd_users(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = RUN_CLOCK,
) -> DataFrame:
    """Derive user attributes for every parseable record in the user topic, and return the resulting log."""
    job = DetailJob(spark, resolve_work_folder(spark, target), CODE_USERS, as_of)
    return job.run(Shop(spark, data_dir).stream("user_topic")).log.values()


def layered_dws_summary(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = RUN_CLOCK,
) -> DataFrame:
    """Stream both topics through the detail logs into the summary log, and return its current aggregates."""
    chain = SummaryChain(spark, resolve_work_folder(spark, target), as_of)
    return chain.run(*Shop(spark, data_dir).topics()).summary.log.latest()


def layered_ads_metrics(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = RUN_CLOCK,
) -> DataFrame:
    """Stream both topics through all persisted layers, and return the metrics by date and city level."""
    chain = MetricsChain(spark, resolve_work_folder(spark, target), as_of)
    return chain.run(*Shop(spark, data_dir).topics()).metrics.log.latest()
