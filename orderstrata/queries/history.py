"""Historical queries over the change logs, and log compaction."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from orderstrata.jobs.exports import write_versioned_batch
from orderstrata.jobs.maintenance import (
    ORDER_LOG_RETENTION,
    USER_LOG_RETENTION,
    compact_log,
)
from orderstrata.operators.changelog import ChangingTable
from orderstrata.plans import history, order_flow
from orderstrata.queries import RUN_CLOCK
from orderstrata.schemas import ORDERS
from orderstrata.session import resolve_work_folder
from orderstrata.sources.logs import BatchLog
from orderstrata.sources.shop import Shop

NEW_YEAR = datetime(RUN_CLOCK.year, 1, 1)
WEEK_AGO = RUN_CLOCK - timedelta(weeks=1)


def orders_time_travel(
    spark: SparkSession, data_dir: str, moment: datetime = NEW_YEAR
) -> DataFrame:
    """Return the order table as of ``moment``, with the log sequence number of each row version."""
    return (
        Shop(spark, data_dir)
        .orders()
        .until(moment)
        .current()
        .selectExpr(*ORDERS.columns, "seq AS version_seq")
    )


def orders_net_changes(
    spark: SparkSession,
    data_dir: str,
    since: datetime = WEEK_AGO,
    until: datetime = RUN_CLOCK,
) -> DataFrame:
    """Compute the net changes between the order table snapshots at ``since`` and ``until``."""
    return history.compute_net_changes(Shop(spark, data_dir).orders(), since, until)


def retained_snapshot_totals(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_CLOCK
) -> DataFrame:
    """Compute order count and revenue per status for each of the last 24 hourly snapshots."""
    return history.compute_hourly_totals(
        Shop(spark, data_dir).orders(), as_of.replace(minute=0, second=0, microsecond=0)
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and value of orders awaiting shipment or completion at the end of each day."""
    return history.compute_open_backlog(Shop(spark, data_dir).orders())


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much later changes have restated each day's closing revenue."""
    return history.compute_revenue_restatement(Shop(spark, data_dir).orders())


def user_history_intervals(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the users as a Type 2 slowly changing dimension (SCD), with one row per validity interval."""
    return write_versioned_batch(
        history.build_user_history(Shop(spark, data_dir).users()),
        resolve_work_folder(spark, target),
    )


def orders_with_city_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the buyer's order-time and current city to valid orders, to show how relocation affects regional sales."""
    reader = Shop(spark, data_dir)
    return history.with_historical_and_current_city(reader.orders(), reader.users())


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and elapsed time of each order status transition."""
    return order_flow.compute_status_transitions(
        Shop(spark, data_dir).table("order_changes")
    )


def order_fulfilment_times(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each order's time to shipment and completion, and return exact percentiles per day and category."""
    fulfilment_times = order_flow.compute_fulfilment_times(
        Shop(spark, data_dir).table("order_changes")
    )
    return order_flow.compute_fulfilment_funnel(
        write_versioned_batch(fulfilment_times, resolve_work_folder(spark, target))
    )


def order_log_compaction(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    retention: timedelta = ORDER_LOG_RETENTION,
    as_of: datetime = RUN_CLOCK,
) -> DataFrame:
    """Compact a stored copy of the order log, keeping a week of history plus each order's latest change before that."""
    return _compact_change_log(
        Shop(spark, data_dir).orders(),
        resolve_work_folder(spark, target),
        retention,
        as_of,
    )


def user_log_compaction(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    retention: timedelta = USER_LOG_RETENTION,
    as_of: datetime = RUN_CLOCK,
) -> DataFrame:
    """Compact a stored copy of the user log, keeping 30 days of history plus each user's latest change before that."""
    return _compact_change_log(
        Shop(spark, data_dir).users(),
        resolve_work_folder(spark, target),
        retention,
        as_of,
    )


def _compact_change_log(
    table: ChangingTable, path: str, retention: timedelta, as_of: datetime
) -> DataFrame:
    generations = BatchLog(table.changes.sparkSession, path, table.changes.schema)
    return compact_log(
        generations, table.changes, table.spec.key, retention, as_of
    ).drop("arrival_time", "old_row")
