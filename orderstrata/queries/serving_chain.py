"""The serving chain, stage by stage and as a whole: capture, clean, join and serve."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderstrata.functions.rules import is_valid_order
from orderstrata.operators.changelog import ChangingTable
from orderstrata.plans.detail import clean_orders
from orderstrata.plans.wide import to_serving_rows, wide_orders
from orderstrata.queries import RUN_CLOCK
from orderstrata.schemas import ORDERS, SERVING_ORDERS, USERS, WIDE_ORDERS
from orderstrata.session import run_concurrently, resolve_work_folder
from orderstrata.sources.jdbc import JdbcTable
from orderstrata.sources.shop import Shop
from orderstrata.streaming.capture import CaptureJob
from orderstrata.streaming.chains import ServingChain, TopicServingChain
from orderstrata.streaming.detail import CLEAN_ORDERS, DetailJob
from orderstrata.streaming.serving import ServingJob
from orderstrata.streaming.wide import DirectWideLogJob, WideLogJob, WideTableJob


def cdc_orders_to_ods(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Capture the order table into the raw layer, a keyed JSON log, and show every record of that log."""
    return (
        CaptureJob(spark, resolve_work_folder(spark, target), ORDERS)
        .run(Shop(spark, data_dir).live_orders())
        .log.history()
    )


def cdc_users_to_ods(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Capture the user table into the raw layer, a keyed JSON log, and show every record of that log."""
    return (
        CaptureJob(spark, resolve_work_folder(spark, target), USERS)
        .run(Shop(spark, data_dir).live_users())
        .log.history()
    )


def ods_to_dwd_orders(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = RUN_CLOCK,
) -> DataFrame:
    """Clean the raw order topic into the detail log: every valid version of an order, with its labels."""
    job = DetailJob(spark, resolve_work_folder(spark, target), CLEAN_ORDERS, as_of)
    return job.run(Shop(spark, data_dir).stream("order_topic")).log.values()


def dwd_to_wide_orders(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = RUN_CLOCK,
) -> DataFrame:
    """Join the cleaned order topic to the user topic, and show the last wide record published for each order."""
    shop = Shop(spark, data_dir)
    folder = resolve_work_folder(spark, target)
    detail = DetailJob(spark, f"{folder}/dwd_orders", CLEAN_ORDERS, as_of).run(
        shop.stream("order_topic")
    )
    wide = WideLogJob(spark, f"{folder}/wide_orders", as_of).run(
        detail.log.stream(), shop.stream("user_topic")
    )
    return wide.log.latest().selectExpr(*WIDE_ORDERS.columns)


def wide_to_serving_upsert(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = RUN_CLOCK,
) -> DataFrame:
    """Bring an existing serving table up to date with the wide orders that the order changes give."""
    shop = Shop(spark, data_dir)
    folder = resolve_work_folder(spark, target)
    wide = DirectWideLogJob(spark, f"{folder}/wide_orders", as_of)
    serving = ServingJob(spark, f"{folder}/serving_orders", as_of)
    # The serving table takes the place of the order snapshot.
    orders = ChangingTable.without_snapshot(ORDERS, shop.stream("order_changes"))
    run_concurrently(
        spark,
        lambda: wide.run(orders, shop.live_users()),
        lambda: serving.load(shop.table("serving_orders")),
    )
    return serving.run(wide.log.stream()).read()


def cdc_to_serving_chain(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = RUN_CLOCK,
    fresh: bool = False,
) -> DataFrame:
    """Run all four stages on the snapshots and changes, and show the serving table. It keeps deleted orders."""
    shop = Shop(spark, data_dir)
    chain = ServingChain(spark, resolve_work_folder(spark, target), as_of, fresh)
    return chain.run(shop.live_orders(), shop.live_users()).serving.read()


def checked_serving_sink(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = RUN_CLOCK,
    servers: str | None = None,
    database: JdbcTable | None = None,
) -> DataFrame:
    """Serve the orders of the raw topics under the table's constraints, and show each as served or refused.

    The topics come from the Kafka ``servers`` or from files, and the rows go to a ``database`` table or to ``target``.
    """
    chain = TopicServingChain(
        spark, resolve_work_folder(spark, target), as_of, database=database
    )
    return chain.run(*Shop(spark, data_dir).topics(servers)).serving.outcomes()


def stream_wide_orders(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = RUN_CLOCK,
) -> DataFrame:
    """Maintain a table of wide orders that, unlike the serving table, follows deletes and invalidations too."""
    shop = Shop(spark, data_dir)
    job = WideTableJob(spark, resolve_work_folder(spark, target), as_of)
    return job.run(shop.live_orders(), shop.live_users()).table.read()


def current_wide_orders(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_CLOCK
) -> DataFrame:
    """Every current valid order beside its buyer, in one batch pass that stores nothing."""
    shop = Shop(spark, data_dir)
    orders = shop.orders()
    cleaned = clean_orders(orders.current(is_valid_order()))
    return wide_orders(
        cleaned, shop.users().current(), as_of, like=orders.versions()
    ).selectExpr(*WIDE_ORDERS.columns)


def serving_table_rebuild(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_CLOCK,
    warehouse: str | None = None,
) -> DataFrame:
    """What the serving chain converges to, in one batch pass. It is also written to a stopped ``warehouse``'s table."""
    shop = Shop(spark, data_dir)
    orders = shop.orders()
    cleaned = clean_orders(orders.replayed(is_valid_order()))
    wide = wide_orders(cleaned, shop.users().replayed(), as_of, like=orders.versions())
    rows = to_serving_rows(wide, as_of).selectExpr(*SERVING_ORDERS.columns)
    if warehouse is None:
        return rows
    table = ServingChain(spark, warehouse).stopped_table()
    table.upsert(rows)
    return table.read()
