"""Jobs that maintain stream monitoring metrics: revenue corrections, latency and hot buyer keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType

from orderstrata.operators.changelog import deduplicate
from orderstrata.plans.latency import compute_sliding_window_grades
from orderstrata.plans.order_flow import compute_revenue_deltas
from orderstrata.plans.sketches import find_hot_keys, merge_hot_keys
from orderstrata.schemas import MONEY_SUM, TableSpec, schema
from orderstrata.session import cached
from orderstrata.sources.keyed_table import KeyedTable
from orderstrata.sources.logs import BatchLog
from orderstrata.streaming.job import StreamJob

_COUNT_TYPE = LongType()
_LEDGER_CHANGE_SCHEMA = schema(
    "seq op change_time order_time total_amount old_row",
    old_row=schema("order_time total_amount"),
)
_HOT_KEY_SCHEMA = schema(
    "user_id estimated_rows total_rows",
    estimated_rows=_COUNT_TYPE,
    total_rows=_COUNT_TYPE,
)

REVENUE_LEDGER = TableSpec(
    ("change_hour", "order_date"),
    schema(
        "change_hour order_date added_rows retracted_rows revenue_delta",
        added_rows=_COUNT_TYPE,
        retracted_rows=_COUNT_TYPE,
        revenue_delta=MONEY_SUM,
    ),
    nullable_key=True,
)
LATENCY_WINDOWS = TableSpec(
    ("window_start",),
    schema(
        "window_start window_end order_count excellent good slow avg_latency_seconds",
        excellent=_COUNT_TYPE,
        good=_COUNT_TYPE,
        slow=_COUNT_TYPE,
        avg_latency_seconds=DoubleType(),
    ),
)


class RevenueLedgerJob(StreamJob):
    """Records each order change exactly once and maintains hourly totals of additions and retractions."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.booked = BatchLog(spark, f"{path}/state", _LEDGER_CHANGE_SCHEMA)
        self.table = KeyedTable(spark, path, REVENUE_LEDGER)

    def prepare(self, order_changes: DataFrame) -> DataFrame:
        return order_changes.to(_LEDGER_CHANGE_SCHEMA)

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        self.booked.publish_unseen(batch, deduplicate(batch_df))
        self.table.add(batch, compute_revenue_deltas(self.booked.read_batch(batch)))


class LatencyMonitorJob(StreamJob):
    """Maintains latency grades over one-hour sliding windows. Spark's state store holds one row per window."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = KeyedTable(spark, path, LATENCY_WINDOWS)

    def prepare(self, served_orders: DataFrame) -> DataFrame:
        return compute_sliding_window_grades(served_orders)

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        # Materialize the batch so that the state store advances even when a replay skips the write.
        with cached(batch_df):
            self.table.write(batch, batch_df)


class HotBuyerJob(StreamJob):
    """Tracks the buyers with the most input rows in a fixed-size sketch."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.summaries = BatchLog(spark, path, _HOT_KEY_SCHEMA)

    def hot_buyers(self, share_threshold: float = 0.01) -> DataFrame:
        return find_hot_keys(self.summaries.read_last(), share_threshold)

    def prepare(self, order_changes: DataFrame) -> DataFrame:
        return order_changes.select("user_id")

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        self.summaries.publish(
            batch,
            merge_hot_keys(self.summaries.read_batch(batch - 1), batch_df, "user_id"),
        )
