"""Queries for the lake architecture: load its two tables and expose the layers as views over them.

View queries read the existing lake at ``lake``. If it is omitted, they first load the current rows into a new lake.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderstrata.jobs.lake import Lake
from orderstrata.jobs.maintenance import promote_raw_orders
from orderstrata.operators.unions import empty_dataframe, union_all
from orderstrata.plans.lake import (
    build_order_lake,
    union_lake_rows,
    build_user_lake,
    with_order_ranks,
)
from orderstrata.queries import RUN_CLOCK
from orderstrata.schemas import LAKE_ORDERS, LAKE_USERS
from orderstrata.session import materialized, resolve_work_folder
from orderstrata.sources.keyed_table import KeyedTable
from orderstrata.sources.logs import INITIAL_LOAD
from orderstrata.sources.shop import Shop
from orderstrata.streaming.lake import LakeJob, OrderLakeJob, UserLakeJob


def cdc_to_lake_chain(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = RUN_CLOCK,
    backfill: bool = False,
) -> DataFrame:
    """Seed a lake with historical rows, apply CDC for both tables, keep its views current, and return all rows."""
    shop = Shop(spark, data_dir)
    job = LakeJob(
        spark, resolve_work_folder(spark, target), as_of, shop.early_rows(), backfill
    )
    lake = job.run(shop.live_orders(), shop.live_users()).lake
    return union_lake_rows(*lake.read(lake.orders, lake.users))


def lake_orders_upsert(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = RUN_CLOCK,
) -> DataFrame:
    """Upsert the order snapshot and changes into the lake, and return the table with its codes and ranks."""
    job = OrderLakeJob(spark, resolve_work_folder(spark, target), as_of)
    return job.run(Shop(spark, data_dir).live_orders()).lake.ranked_orders()


def lake_users_upsert(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = RUN_CLOCK,
) -> DataFrame:
    """Upsert the user snapshot and changes into the lake, and return the table with its derived attributes."""
    job = UserLakeJob(spark, resolve_work_folder(spark, target), as_of)
    (users,) = job.run(Shop(spark, data_dir).live_users()).lake.read(job.lake.users)
    return users.select(*LAKE_USERS.columns)


def lake_change_feed(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = RUN_CLOCK,
) -> DataFrame:
    """Consume the order lake's change feed during a load, and return the inserts, updates and deletes received.

    Each update is emitted as a pre-image and a post-image. Replaying the batches in order rebuilds the lake's orders.
    Ranks are excluded because one order can change the rank of every other order on the same date.
    """
    folder = resolve_work_folder(spark, target)
    job = OrderLakeJob(spark, f"{folder}/lake", as_of, publish_changes=True)
    subscriber = (
        job.feed.stream()
        .writeStream.trigger(processingTime="200 milliseconds")
        .start(
            f"{folder}/received", "parquet", checkpointLocation=f"{folder}/subscriber"
        )
    )
    try:
        job.run(Shop(spark, data_dir).live_orders())
        subscriber.processAllAvailable()
    finally:
        subscriber.stop()
    changes = spark.read.schema(job.feed.schema).parquet(f"{folder}/received")
    return changes.selectExpr("batch", "change_type", "seq", *LAKE_ORDERS.columns)


def lake_early_orders_backfill(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = RUN_CLOCK,
) -> DataFrame:
    """Backfill historical orders into a lake table, promote valid raw rows to the detail layer, and return it."""
    table = KeyedTable(spark, resolve_work_folder(spark, target), LAKE_ORDERS)
    historical_orders = Shop(spark, data_dir).table("early_lake_orders")
    table.write(
        INITIAL_LOAD,
        union_all(historical_orders, empty_dataframe(spark, LAKE_ORDERS.schema)),
    )
    promote_raw_orders(table, as_of)
    return table.read()


def _register_order_views(
    shop: Shop, lake: str | None, as_of: datetime | None = None
) -> dict[str, DataFrame]:
    data_lake = Lake(shop.spark, resolve_work_folder(shop.spark, lake))
    if lake is None:
        data_lake.load(
            orders=build_order_lake(
                shop.orders().current(), as_of, shop.table("early_lake_orders")
            )
        )
    return data_lake.register_views()


def _register_user_views(
    shop: Shop, lake: str | None, as_of: datetime | None = None
) -> dict[str, DataFrame]:
    data_lake = Lake(shop.spark, resolve_work_folder(shop.spark, lake))
    if lake is None:
        data_lake.load(
            users=build_user_lake(
                shop.users().current(), as_of, shop.table("early_lake_users")
            )
        )
    return data_lake.register_views()


def _register_summary_views(
    shop: Shop, lake: str | None, as_of: datetime
) -> dict[str, DataFrame]:
    data_lake = Lake(shop.spark, resolve_work_folder(shop.spark, lake))
    if lake is None:
        data_lake.load(
            build_order_lake(shop.orders().current(), as_of),
            build_user_lake(shop.users().current(), as_of),
        )
    return data_lake.register_views()


def lake_ods_orders_view(
    spark: SparkSession, data_dir: str, lake: str | None = None
) -> DataFrame:
    """Return the ``ods_orders`` view: imported raw orders that no load has overwritten."""
    return _register_order_views(Shop(spark, data_dir), lake)["ods_orders"]


def lake_ods_users_view(
    spark: SparkSession, data_dir: str, lake: str | None = None
) -> DataFrame:
    """Return the ``ods_users`` view: imported raw users that no load has overwritten."""
    return _register_user_views(Shop(spark, data_dir), lake)["ods_users"]


def lake_dwd_orders_view(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_CLOCK,
    lake: str | None = None,
) -> DataFrame:
    """Return the ``dwd_orders`` view: loaded orders plus imported orders already tagged as detail rows."""
    return _register_order_views(Shop(spark, data_dir), lake, as_of)["dwd_orders"]


def lake_dwd_users_view(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_CLOCK,
    lake: str | None = None,
) -> DataFrame:
    """Return the ``dwd_users`` view: loaded users plus imported users already tagged as detail rows."""
    return _register_user_views(Shop(spark, data_dir), lake, as_of)["dwd_users"]


def lake_dws_summary_view(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_CLOCK,
    lake: str | None = None,
) -> DataFrame:
    """Return the ``dws_summary`` view: sales to known buyers by date, city level and category."""
    return _register_summary_views(Shop(spark, data_dir), lake, as_of)["dws_summary"]


def lake_ads_metrics_view(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_CLOCK,
    lake: str | None = None,
) -> DataFrame:
    """Return the ``ads_metrics`` view: the summary by date and city level, with growth over the previous date."""
    return _register_summary_views(Shop(spark, data_dir), lake, as_of)["ads_metrics"]


def daily_order_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-compute daily and category ranks for current valid orders, to validate or restore the lake's ranks."""
    orders = build_order_lake(Shop(spark, data_dir).orders().current())
    return with_order_ranks(
        materialized(
            orders.select("order_id", "order_date", "product_category", "total_amount")
        )
    )
