"""Data ingestion: back-office writes, CDC envelopes, upsert topics and batch catch-up."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderstrata.jobs.exports import write_versioned_batch
from orderstrata.jobs.maintenance import catch_up
from orderstrata.jobs.order_writes import OrderWriteProcessor
from orderstrata.operators.unions import tagged_union, union_all
from orderstrata.plans.envelopes import flatten_changes
from orderstrata.plans.order_writes import apply_insert_defaults
from orderstrata.queries import RUN_CLOCK
from orderstrata.schemas import ORDERS
from orderstrata.session import run_concurrently, resolve_work_folder
from orderstrata.sources.keyed_table import KeyedTable
from orderstrata.sources.logs import INITIAL_LOAD
from orderstrata.sources.shop import Shop
from orderstrata.streaming.capture import EnvelopeSplitJob, LatestValueJob
from orderstrata.streaming.wide import WideTableJob


def order_insert_defaults(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Parse back-office inserts into order rows with defaults applied. Writes malformed inserts to ``target``."""
    inserts = apply_insert_defaults(Shop(spark, data_dir).spread_table("order_writes"))
    write_versioned_batch(
        inserts.filter("NOT readable").select("write_id", "payload"),
        resolve_work_folder(spark, target),
    )
    return inserts.filter("readable").select(
        "write_id", *ORDERS.columns, "defaulted_fields"
    )


def order_insert_constraints(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load back-office inserts into a copy of the order table, and report each one's acceptance or rejection reason."""
    reader = Shop(spark, data_dir)
    processor = OrderWriteProcessor(spark, resolve_work_folder(spark, target))
    processor.load(reader.table("source_orders"))
    processor.insert(reader.spread_table("order_writes"))
    return (
        processor.verdicts()
        .filter("kind = 'insert'")
        .select("write_id", "order_id", "verdict")
    )


def order_update_touch(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply back-office updates to a copy of the order table, setting ``updated_at``, and return the table."""
    reader = Shop(spark, data_dir)
    processor = OrderWriteProcessor(spark, resolve_work_folder(spark, target))
    processor.load(reader.table("source_orders"))
    processor.update(reader.spread_table("order_writes"))
    return processor.table.read()


def capture_feed_split(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Split the CDC feed into order and user change logs, and return each envelope's route and contents."""
    job = EnvelopeSplitJob(spark, resolve_work_folder(spark, target)).run(
        Shop(spark, data_dir).stream("capture_feed")
    )
    routed = tagged_union(
        **{table: flatten_changes(log.read()) for table, log in job.logs.items()}
    )
    routed = routed.selectExpr("seq", "feed AS route", "* EXCEPT (seq, feed)")
    return union_all(routed, job.set_aside.read().select("seq", "route"))


def capture_feed_wide_orders(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = RUN_CLOCK,
) -> DataFrame:
    """Maintain the wide order table using raw CDC envelopes as the only input."""
    folder = resolve_work_folder(spark, target)
    split_job = EnvelopeSplitJob(spark, f"{folder}/changes").run(
        Shop(spark, data_dir).stream("capture_feed")
    )
    wide_job = WideTableJob(spark, f"{folder}/wide_orders", as_of)
    return wide_job.run(
        split_job.live_table("orders"), split_job.live_table("users")
    ).table.read()


def topic_latest_values(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the latest raw value for each non-deleted key in both topics, as in a compacted topic."""
    reader = Shop(spark, data_dir)
    folder = resolve_work_folder(spark, target)
    topics = {"orders": "order_topic", "users": "user_topic"}
    jobs = {name: LatestValueJob(spark, f"{folder}/{name}") for name in topics}
    run_concurrently(
        spark,
        *[
            partial(jobs[name].run, reader.stream(table))
            for name, table in topics.items()
        ],
    )
    return tagged_union(
        **{name: job.table.read() for name, job in jobs.items()}
    ).withColumnRenamed("feed", "topic")


def current_orders_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the delivered changes into a stored order table, one batch per arrival date, and return the table."""
    orders = Shop(spark, data_dir).orders()
    table = KeyedTable(spark, resolve_work_folder(spark, target), ORDERS.plus("seq"))
    table.write(INITIAL_LOAD, orders.snapshot_versions())
    catch_up(table, orders.changes)
    return table.read().withColumnRenamed("seq", "last_seq")
