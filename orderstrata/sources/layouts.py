"""Partitioned logs that enable partition pruning by date or buyer."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orderstrata.operators.selection import RowFilter, make_value_filter
from orderstrata.sources import files
from orderstrata.sources.logs import BatchLog

PARTITION_COLUMN = "part"
BUYER_BUCKETS_SETTING = "spark.orderstrata.buyerBuckets"


@dataclass(frozen=True)
class PartitionLayout:
    """A partitioning scheme. ``part`` is the SQL partition expression; it depends only on ``column`` and is never null."""

    column: str
    part: str
    sort_by: tuple[str, ...] = ()

    def selection(self, values: DataFrame, exactly: bool = True) -> RowFilter:
        """Build a filter on values of ``column`` that combines ``make_value_filter`` with partition pruning.

        Pruning collects only the distinct partition names to the driver, regardless of the number of values.
        """
        partitions = [
            partition
            for (partition,) in values.selectExpr(self.part).distinct().collect()
        ]
        value_filter = make_value_filter(values, exactly)
        return lambda df: value_filter(
            df.filter(F.col(PARTITION_COLUMN).isin(partitions))
        )


BY_MONTH = PartitionLayout(
    "order_date",
    "coalesce(substring(order_date, 1, 7), 'undated')",
    sort_by=("order_date",),
)


def resolve_buyer_bucketing(
    spark: SparkSession, folder: str, table_name: str
) -> tuple[str, PartitionLayout]:
    """Return the path and layout of a table in ``folder`` that is bucketed by ``user_id``.

    A new table gets ``spark.orderstrata.buyerBuckets`` buckets, by default one per shuffle partition. The bucket count
    is encoded in the path, so changing the setting does not affect existing tables.
    """
    num_buckets = spark.conf.get(BUYER_BUCKETS_SETTING, None) or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    (dir_name,) = files.names_in(spark, folder, f"{table_name}-in-*") or [
        f"{table_name}-in-{int(num_buckets)}"
    ]
    return f"{folder}/{dir_name}", PartitionLayout(
        "user_id", f"string(pmod(xxhash64(user_id), {dir_name.rpartition('-')[2]}))"
    )


class PartitionedLog(BatchLog):
    """A log whose batches are partitioned by a layout. Each file is sorted by the layout's ``sort_by``, then ``key``."""

    # Partition discovery across multiple folders only works if those folders also have partition-style names.
    _folder_prefix = "folder="

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType,
        layout: PartitionLayout,
        key: Sequence[str],
    ):
        super().__init__(spark, path, columns)
        self.layout = layout
        self._order = [PARTITION_COLUMN, *layout.sort_by, *key]

    def store(self, rows: DataFrame, folder: str) -> None:
        # Rebalance so that small partitions get a single file and skewed ones are split across tasks.
        balanced = (
            rows.to(self.schema)
            .withColumn(PARTITION_COLUMN, F.expr(self.layout.part))
            .hint("rebalance", PARTITION_COLUMN)
        )
        files.publish(
            balanced.sortWithinPartitions(*self._order), folder, PARTITION_COLUMN
        )

    def scan(self, folders: Sequence[str]) -> DataFrame:
        read_schema = StructType(
            [*self.schema, StructField(PARTITION_COLUMN, StringType())]
        )
        df = files.read_parquet(
            self.spark, folders, read_schema, basePath=self.path
        ).select(*read_schema.names)
        # This predicate is always true, but lets the optimizer derive a partition filter from an equality filter.
        return df.filter(f"{PARTITION_COLUMN} = {self.layout.part}")
