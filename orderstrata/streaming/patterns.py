"""Jobs that detect patterns in the sequence of an order's changes.

A late change can fall anywhere in that sequence and create or invalidate a match. The jobs therefore store the status
history, and recompute and replace an order's matches whenever the order changes.
"""

from abc import abstractmethod
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from orderstrata.functions.times import processing_time, timestamp
from orderstrata.operators.changelog import deduplicate
from orderstrata.operators.selection import make_id_filter
from orderstrata.plans.order_flow import (
    PENDING_SLA,
    find_lifecycle_matches,
    find_pending_intervals,
)
from orderstrata.schemas import TableSpec, schema
from orderstrata.session import cached
from orderstrata.sources.keyed_table import KeyedTable
from orderstrata.streaming.job import StreamJob, with_heartbeat

_HISTORY = TableSpec(
    ("order_id", "seq"), schema("order_id seq op order_status user_id change_time")
)
ALERTS = TableSpec(
    ("order_id", "start_seq"),
    schema("order_id start_seq user_id pending_since due_time ended_time is_raised"),
)
MATCHES = TableSpec(
    ("order_id", "insert_seq"),
    schema("order_id insert_seq placed_time shipped_time completed_time"),
)


class OrderPatternJob(StreamJob):
    """Maintains a table of pattern matches whose first key column is the order ID."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        output_spec: TableSpec,
        as_of: datetime | None = None,
    ):
        super().__init__(spark, path, as_of)
        self.history = KeyedTable(spark, f"{path}/state", _HISTORY)
        self.table = KeyedTable(spark, path, output_spec)

    @abstractmethod
    def find(self, history: DataFrame) -> DataFrame:
        """Return the pattern matches in ``history``, which holds the complete history of each order it includes."""

    def orders_to_review(self, batch: int) -> DataFrame:
        return self.history.written(batch).select("order_id")

    def prepare(self, order_changes: DataFrame) -> DataFrame:
        return order_changes.select(*_HISTORY.columns)

    def is_idle(self, batch_df: DataFrame) -> bool:
        return batch_df.isEmpty()

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        # Reprocessing changes is idempotent, so the tables' batch IDs advance only on non-idle micro-batches.
        if not self.is_idle(batch_df):
            self.review(batch_df, self.table.last_batch() + 1)

    def review(self, batch_df: DataFrame, batch: int) -> None:
        self.history.write(batch, deduplicate(batch_df))
        if self.table.starts_with(batch):
            self.table.write(batch, self.find(self.history.read(batch)))
            return
        with cached(self.orders_to_review(batch).distinct()) as order_ids:
            order_filter = make_id_filter(order_ids)
            with cached(self.history.lookup(order_filter, batch)) as history:
                self.table.replace(
                    batch,
                    self.table.lookup(order_filter, batch - 1),
                    self.find(history),
                )


class LifecycleJob(OrderPatternJob):
    """Tracks orders that went from pending to shipped to completed with no other status in between."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, MATCHES)

    def find(self, history: DataFrame) -> DataFrame:
        return find_lifecycle_matches(history)


class OverdueJob(OrderPatternJob):
    """Raises an alert for each interval in which an order stays pending longer than the SLA.

    Open intervals that are not yet overdue are also stored, with ``is_raised`` set to false. The job runs on every
    trigger, even without new changes, and raises the alert once the due time has passed. Idle triggers before then
    do not read or write any table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        as_of: datetime | None = None,
        sla: timedelta = PENDING_SLA,
    ):
        super().__init__(spark, path, ALERTS, as_of)
        self.allowance = sla
        # Cached Row with the earliest due time among intervals not yet alerted on; None until it is looked up.
        self._next_due: Row | None = None

    def alerts(self) -> DataFrame:
        return self.table.read().filter("is_raised").drop("is_raised")

    def prepare(self, order_changes: DataFrame) -> DataFrame:
        return with_heartbeat(super().prepare(order_changes))

    def is_idle(self, batch_df: DataFrame) -> bool:
        if not super().is_idle(batch_df):
            return False
        self._next_due = (
            self._next_due
            or self.table.read().filter("NOT is_raised").agg(F.min("due_time")).first()
        )
        (due_time,) = self._next_due
        return (
            due_time is None
            or self.spark.range(1, numPartitions=1)
            .filter(timestamp(due_time) < processing_time(self.as_of))
            .isEmpty()
        )

    def review(self, batch_df: DataFrame, batch: int) -> None:
        self._next_due = None
        super().review(batch_df, batch)

    def orders_to_review(self, batch: int) -> DataFrame:
        newly_overdue_df = (
            self.table.read(batch - 1)
            .filter("NOT is_raised")
            .filter(F.col("due_time") < processing_time(self.as_of))
        )
        return (
            super().orders_to_review(batch).union(newly_overdue_df.select("order_id"))
        )

    def find(self, history: DataFrame) -> DataFrame:
        is_raised = F.coalesce("ended_time", processing_time(self.as_of)) > F.col(
            "due_time"
        )
        pending_intervals = find_pending_intervals(history, self.allowance).withColumn(
            "is_raised", is_raised
        )
        return pending_intervals.filter("is_raised OR ended_time IS NULL")
