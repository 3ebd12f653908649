"""The join of orders and users, kept up to date from both sides.

Spark's own outer join of two streams needs a watermark and cannot take a row back, and a join with a static table
never revisits old orders. So both sides are kept as keyed tables, and each micro-batch joins again the orders
that changed and the orders of the users that changed.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstrata.functions.rules import is_valid_order
from orderstrata.operators.changelog import is_delete
from orderstrata.operators.selection import make_value_filter
from orderstrata.operators.unions import tagged_union, union_all
from orderstrata.plans.detail import clean_orders
from orderstrata.plans.wide import wide_orders
from orderstrata.schemas import (
    CLEAN_ORDERS,
    ORDERS,
    RECORDS,
    VERSIONED_WIDE_ORDERS,
    USERS,
    WIDE_ORDERS,
    TableSpec,
)
from orderstrata.session import cached, run_concurrently
from orderstrata.sources.keyed_table import KeyedTable
from orderstrata.sources.layouts import resolve_buyer_bucketing
from orderstrata.sources.logs import BatchLog, RecordLog, decode_trusted_records
from orderstrata.streaming.detail import ingest_untrusted_records
from orderstrata.streaming.job import SnapshotJob, StreamJob


class JoinState:
    """The latest version of every order and every user, in tables that have a ``seq``."""

    def __init__(self, orders: KeyedTable, users: KeyedTable):
        self.spark = orders.spark
        self.orders = orders
        self.users = users

    def merge(self, batch: int, changes: DataFrame) -> None:
        """Apply a ``tagged_union`` of orders and users."""
        run_concurrently(
            self.spark,
            lambda: self.orders.merge(batch, changes.filter("feed = 'orders'")),
            lambda: self.users.merge(batch, changes.filter("feed = 'users'")),
        )


class BucketedJoinState(JoinState):
    """Join sides whose orders are partitioned by buyer, so that a changed user's orders are in one bucket."""

    def __init__(self, spark: SparkSession, path: str, orders: TableSpec):
        orders_path, self._buckets = resolve_buyer_bucketing(spark, path, "orders")
        super().__init__(
            KeyedTable(spark, orders_path, orders.plus("seq"), self._buckets),
            KeyedTable(spark, f"{path}/users", USERS.plus("seq")),
        )

    @contextmanager
    def to_rejoin(self, batch: int) -> Iterator[tuple[DataFrame, DataFrame]]:
        """The live orders whose joined row ``batch`` changes, and their buyers."""
        if self.orders.starts_with(batch):
            yield self.orders.read(batch), self.users.read(batch)
            return
        changed = self.orders.written(batch)
        buyer_ids = (
            changed.select("user_id")
            .union(self.users.written(batch).select("user_id"))
            .distinct()
        )
        with cached(
            self.orders_of_changed_users(batch).join(changed, "order_id", "left_anti")
        ) as unchanged:
            orders = (
                changed.filter("NOT is_deleted")
                .drop("is_deleted")
                .unionByName(unchanged)
            )
            yield orders, self.users.lookup(make_value_filter(buyer_ids), batch)

    def orders_of_changed_users(self, batch: int) -> DataFrame:
        return self.orders.lookup(
            self._buckets.selection(self.users.written(batch).select("user_id")),
            batch - 1,
        )


class WideLogJob(StreamJob):
    """Joins the log of a cleaning job to a raw log or topic of users, and publishes wide orders.

    Both are read as appends, so nothing is ever removed. An order is published again whenever its user arrives or
    changes. Unreadable user records go to ``rejects``; the cleaning job has set aside the unreadable orders.
    """

    def __init__(self, spark: SparkSession, path: str, as_of: datetime | None = None):
        super().__init__(spark, path, as_of)
        self.sides = BucketedJoinState(spark, f"{path}/state", CLEAN_ORDERS)
        self.log = RecordLog(spark, path, VERSIONED_WIDE_ORDERS)
        self.rejects = BatchLog(spark, f"{path}/rejects", RECORDS)

    def prepare(self, order_records: DataFrame, user_records: DataFrame) -> DataFrame:
        return tagged_union(
            orders=order_records.to(RECORDS), users=user_records.to(RECORDS)
        )

    def _merge_orders(self, batch: int, records: DataFrame) -> None:
        """The key tells which record of an order is the last, so only that one is decoded."""
        keyed = records.select(
            "seq",
            F.from_json("record_key", "order_id long").alias("key"),
            "record_value",
        )
        latest = self.sides.orders.effective(
            batch, keyed.select("seq", "key.order_id", "record_value")
        )
        self.sides.orders.write(
            batch, decode_trusted_records(latest, CLEAN_ORDERS.schema)
        )

    def _merge_users(self, batch: int, records: DataFrame) -> None:
        ingest_untrusted_records(
            records,
            USERS.schema,
            partial(self.sides.users.merge, batch),
            self.rejects,
            batch,
        )

    def apply(self, rows: DataFrame, batch: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self._merge_orders(batch, rows.filter("feed = 'orders'")),
            lambda: self._merge_users(batch, rows.filter("feed = 'users'")),
        )
        with self.sides.to_rejoin(batch) as (orders, users):
            wide = wide_orders(orders, users, self.as_of)
            self.log.publish_results(batch, wide.withColumnRenamed("seq", "order_seq"))


class CapturedWideLogJob(WideLogJob):
    """For the user log of a ``CaptureJob``, which has no repeats and no unreadable records."""

    def _merge_users(self, batch: int, records: DataFrame) -> None:
        self.sides.users.merge(batch, decode_trusted_records(records, USERS.schema))


class DirectWideLogJob(SnapshotJob):
    """Publishes the same log as ``WideLogJob`` straight from the changes, without a raw and a detail log between."""

    def __init__(self, spark: SparkSession, path: str, as_of: datetime | None = None):
        super().__init__(spark, path, as_of)
        self.sides = BucketedJoinState(spark, f"{path}/state", ORDERS)
        self.log = RecordLog(spark, path, VERSIONED_WIDE_ORDERS)

    def prepare(self, orders: DataFrame, users: DataFrame) -> DataFrame:
        kept = tagged_union(orders=orders.filter(is_valid_order()), users=users).filter(
            ~is_delete()
        )
        return kept.drop("op", "change_time")

    def apply(self, rows: DataFrame, batch: int) -> None:
        self.sides.merge(batch, rows)
        with self.sides.to_rejoin(batch) as (orders, users):
            wide = wide_orders(clean_orders(orders), users, self.as_of)
            self.log.publish_results(batch, wide.withColumnRenamed("seq", "order_seq"))


class WideTableJob(SnapshotJob):
    """Keeps a table of wide orders equal to the join of the current orders and users, deletes included."""

    def __init__(self, spark: SparkSession, path: str, as_of: datetime | None = None):
        super().__init__(spark, path, as_of)
        self.sides = BucketedJoinState(spark, f"{path}/state", ORDERS)
        self.table = KeyedTable(spark, path, WIDE_ORDERS)

    def prepare(self, orders: DataFrame, users: DataFrame) -> DataFrame:
        return tagged_union(
            orders=orders.withColumn("is_deleted", is_delete() | ~is_valid_order()),
            users=users.withColumn("is_deleted", is_delete()),
        ).drop("op", "change_time")

    def apply(self, rows: DataFrame, batch: int) -> None:
        self.sides.merge(batch, rows)
        removed = (
            self.sides.orders.written(batch)
            .filter("is_deleted")
            .select("order_id", "is_deleted")
        )
        with self.sides.to_rejoin(batch) as (orders, users):
            wide = wide_orders(clean_orders(orders), users, self.as_of).withColumn(
                "is_deleted", F.lit(False)
            )
            self.table.write(batch, union_all(wide, removed))
