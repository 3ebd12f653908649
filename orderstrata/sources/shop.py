"""Readers for the input tables, each stored as a Parquet file or folder named ``<table>.parquet``."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderstrata import schemas
from orderstrata.operators.changelog import ChangingTable
from orderstrata.sources import broker, files

INPUT_SCHEMAS = {
    "source_orders": schemas.ORDERS.schema,
    "source_users": schemas.USERS.schema,
    "order_changes": schemas.ORDER_CHANGES,
    "user_changes": schemas.USER_CHANGES,
    "serving_orders": schemas.SERVING_ORDERS.schema,
    "early_lake_orders": schemas.IMPORTED_LAKE_ORDERS.schema,
    "early_lake_users": schemas.IMPORTED_LAKE_USERS.schema,
    "order_writes": schemas.ORDER_WRITES,
    "order_topic": schemas.TOPIC,
    "user_topic": schemas.TOPIC,
    "capture_feed": schemas.CAPTURE_FEED,
}


@dataclass(frozen=True)
class Shop:
    """Reads the input tables in ``folder`` with their declared schemas."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return files.read_parquet(
            self.spark, [f"{self.folder}/{name}.parquet"], INPUT_SCHEMAS[name]
        )

    def spread_table(self, name: str) -> DataFrame:
        """Read a table for expensive per-row work such as JSON parsing, repartitioning it if it has too few files."""
        df = self.table(name)
        parallelism = self.spark.sparkContext.defaultParallelism
        return (
            df.repartition(parallelism)
            if 2 * len(df.inputFiles()) < parallelism
            else df
        )

    def stream(self, name: str) -> DataFrame:
        # File streams only accept a single file through a glob pattern. Opening the table verifies that the path exists.
        return files.stream_parquet(
            self.spark, f"{self.folder}/{name}[.]parquet", self.table(name).schema
        )

    def topics(
        self, bootstrap_servers: str | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Stream the order and user topics from Kafka if ``bootstrap_servers`` is given, otherwise from the folder."""
        read_stream = (
            partial(broker.read_topic, self.spark, bootstrap_servers)
            if bootstrap_servers
            else self.stream
        )
        return read_stream("order_topic"), read_stream("user_topic")

    def early_rows(self) -> dict[str, DataFrame]:
        return {
            "orders": self.table("early_lake_orders"),
            "users": self.table("early_lake_users"),
        }

    def orders(self) -> ChangingTable:
        return ChangingTable(
            schemas.ORDERS, self.table("source_orders"), self.table("order_changes")
        )

    def users(self) -> ChangingTable:
        return ChangingTable(
            schemas.USERS, self.table("source_users"), self.table("user_changes")
        )

    def live_orders(self) -> ChangingTable:
        return ChangingTable(
            schemas.ORDERS, self.table("source_orders"), self.stream("order_changes")
        )

    def live_users(self) -> ChangingTable:
        return ChangingTable(
            schemas.USERS, self.table("source_users"), self.stream("user_changes")
        )
