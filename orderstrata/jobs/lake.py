"""Data lake storage: tables, cross-table batch commits, and a view for each layer."""

from pyspark.sql import DataFrame, SparkSession

from orderstrata.plans.lake import layers
from orderstrata.schemas import LAKE_ORDERS, LAKE_USERS, ORDER_RANKS, RANKED_LAKE_ORDERS
from orderstrata.session import run_concurrently
from orderstrata.sources import files
from orderstrata.sources.keyed_table import KeyedTable
from orderstrata.sources.layouts import BY_MONTH
from orderstrata.sources.logs import INITIAL_LOAD, find_last_consecutive


class Lake:
    """Lake tables for orders (partitioned by month), order ranks and users.

    ``is_early`` flags imported rows that have not been replaced by a source row. Ranks are stored in a separate narrow
    table because one order can change the rank of every other order on the same date. A batch is committed once it has
    been written to every table, and readers see only committed batches.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.orders = KeyedTable(
            spark, f"{path}/orders", LAKE_ORDERS.plus("seq is_early"), BY_MONTH
        )
        self.ranks = KeyedTable(spark, f"{path}/ranks", ORDER_RANKS, BY_MONTH)
        self.users = KeyedTable(spark, f"{path}/users", LAKE_USERS.plus("seq is_early"))

    def load(
        self, orders: DataFrame | None = None, users: DataFrame | None = None
    ) -> "Lake":
        """Load ``build_order_lake`` and ``build_user_lake`` output into a new lake in one batch, without ranks."""

        def write_table(table: KeyedTable, df: DataFrame | None) -> None:
            if df is not None:
                table.write(INITIAL_LOAD, df)

        run_concurrently(
            self.spark,
            lambda: write_table(self.orders, orders),
            lambda: write_table(self.users, users),
        )
        self.commit(INITIAL_LOAD)
        return self

    def commit(self, batch_id: int) -> None:
        files.create_marker(self.spark, self._commit_folder(batch_id))

    def is_committed(self, batch_id: int) -> bool:
        return files.exists(self.spark, self._commit_folder(batch_id))

    def version(self) -> int:
        """Return the ID of the latest committed batch."""
        if not self.is_committed(INITIAL_LOAD):
            raise FileNotFoundError(f"No lake has been loaded into {self.path}")
        return find_last_consecutive(self.is_committed)

    def read(self, *tables: KeyedTable, version: int | None = None) -> list[DataFrame]:
        """Read ``tables`` at the same version, by default the latest. Tables that were never loaded are empty."""
        version = self.version() if version is None else version
        return [
            table.read(version if table.log.has(INITIAL_LOAD) else INITIAL_LOAD)
            for table in tables
        ]

    def ranked_orders(self) -> DataFrame:
        """Return orders joined with their ranks. Imported rows without derived columns have null ranks."""
        orders, ranks = self.read(self.orders, self.ranks)
        return orders.join(ranks.drop("order_date"), "order_id", "left").selectExpr(
            *RANKED_LAKE_ORDERS.columns
        )

    def register_views(self, version: int | None = None) -> dict[str, DataFrame]:
        """Register the layers as temporary views pinned to one version, and return them by name.

        ``LakeJob`` calls this after each batch. Other sessions call it to refresh their views.
        """
        views = layers(*self.read(self.orders, self.users, version=version))
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return views

    def _commit_folder(self, batch_id: int) -> str:
        return f"{self.path}/commits/{batch_id}"
