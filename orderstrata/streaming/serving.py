"""The serving layer: upserts wide orders into the table that applications read."""

import logging
import time
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from orderstrata.operators.changelog import latest_by_key
from orderstrata.operators.selection import make_id_filter
from orderstrata.plans.constraints import with_constraint_violations
from orderstrata.plans.wide import to_serving_rows
from orderstrata.schemas import SERVING_ORDERS, VERSIONED_WIDE_ORDERS
from orderstrata.session import cached
from orderstrata.sources.jdbc import JdbcTable
from orderstrata.sources.keyed_table import KeyedTable
from orderstrata.sources.logs import INITIAL_LOAD, decode_trusted_records
from orderstrata.streaming.job import StreamJob

logger = logging.getLogger(__name__)

_PASSTHROUGH_COLUMNS = [
    name
    for name in VERSIONED_WIDE_ORDERS.value_columns
    if name in SERVING_ORDERS.columns
]
_SERVING_INPUT = VERSIONED_WIDE_ORDERS.only(
    "join_time", "order_seq", "user_seq", *_PASSTHROUGH_COLUMNS
)


class ServingJob(StreamJob):
    """Consumes a log of wide orders and upserts them by order ID. Rows are never deleted.

    ``table`` is either the ``database`` table or a table in the job's directory, and holds only the serving columns.
    ``versions`` tracks each row's source record, so an older record never overwrites a newer one, while a new job
    overwrites rows that a previous job left in the database.

    When ``checked`` is enabled, as it always is with a database, rows that violate the table's constraints are
    quarantined in ``refused``. The order's served row stays unchanged until a later valid record replaces it.
    """

    retries = 3
    first_retry_seconds = 1.0

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        as_of: datetime | None = None,
        database: JdbcTable | None = None,
        checked: bool = False,
    ):
        super().__init__(spark, path, as_of)
        self.table = database or KeyedTable(spark, f"{path}/table", SERVING_ORDERS)
        self.versions = KeyedTable(
            spark,
            f"{path}/versions",
            SERVING_ORDERS.only().plus("seq order_seq user_seq"),
        )
        self.refused = KeyedTable(
            spark, f"{path}/refused", SERVING_ORDERS.plus("seq refused_columns")
        )
        self.checked = checked or database is not None

    def load(self, seed_df: DataFrame) -> None:
        """Seed a table in the job's directory with rows from a previous deployment. Any record can overwrite them."""
        self.table.write(INITIAL_LOAD, seed_df)

    def read(self) -> DataFrame:
        return self.table.read()

    def outcomes(self) -> DataFrame:
        """Return each order's latest row, whether served or quarantined, with its ``outcome``."""
        quarantined_df = self.refused.read()
        served_df = (
            self.read()
            .join(quarantined_df, "order_id", "left_anti")
            .selectExpr("*", "string(NULL) AS refused_columns")
        )
        outcome_sql = "nvl2(refused_columns, 'refused', 'served') AS outcome"
        return served_df.unionByName(quarantined_df.drop("seq")).selectExpr(
            "order_id", outcome_sql, "refused_columns", *SERVING_ORDERS.value_columns
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        return to_serving_rows(
            decode_trusted_records(records, _SERVING_INPUT.schema), self.as_of
        ).drop("join_time")

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        if not self.checked:
            self._serve(batch_df, batch)
            return
        with cached(with_constraint_violations(batch_df)) as checked_df:
            # A valid row needs a tombstone in the quarantine table only if it supersedes a quarantined row.
            quarantined_df = self.refused.lookup(
                make_id_filter(checked_df.select("order_id")), batch - 1
            )
            quarantine_ids = quarantined_df.select("order_id").union(
                checked_df.filter("refused_columns IS NOT NULL").select("order_id")
            )
            changes = checked_df.join(quarantine_ids, "order_id", "left_semi")
            self.refused.merge(
                batch, changes.selectExpr("*", "refused_columns IS NULL AS is_deleted")
            )
            self._serve(checked_df.filter("refused_columns IS NULL"), batch)

    def _serve(self, df: DataFrame, batch: int) -> None:
        with cached(
            df if batch == INITIAL_LOAD else latest_by_key(df, ["order_id"])
        ) as latest_df:
            unapplied_df = self.versions.unapplied(latest_df, batch - 1)
            self._upsert(unapplied_df)
            self.versions.write(batch, unapplied_df)

    def _upsert(self, df: DataFrame) -> None:
        for attempt in range(self.retries):
            try:
                return self.table.upsert(df)
            except (OSError, Py4JJavaError, PySparkException):
                logger.warning(
                    "A write of %s failed and will be retried", self.path, exc_info=True
                )
                time.sleep(self.first_retry_seconds * 2**attempt)
        return self.table.upsert(df)
