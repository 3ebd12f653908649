"""The raw layer (ODS): jobs that ingest changes and records without validating their content."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstrata.operators.changelog import ChangingTable, is_delete, deduplicate
from orderstrata.plans import envelopes
from orderstrata.schemas import RECORDS, TableSpec, schema
from orderstrata.session import cached, run_concurrently
from orderstrata.sources.keyed_table import KeyedTable
from orderstrata.sources.logs import INITIAL_LOAD, BatchLog, RecordLog
from orderstrata.streaming.job import SnapshotJob, StreamJob

LATEST_VALUES = TableSpec(
    ("record_key",), schema("record_key seq append_time record_value")
)


class CaptureJob(SnapshotJob):
    """Publishes a table's snapshot, followed by its deduplicated changes, as a keyed JSON log."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        super().__init__(spark, path)
        self.log = RecordLog(spark, path, spec)

    def prepare(self, versions: DataFrame) -> DataFrame:
        return versions.select(
            "seq", is_delete().alias("is_deleted"), *self.log.spec.columns
        )

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        if batch == INITIAL_LOAD:
            self.log.publish(batch, self.log.encode(batch_df))
        else:
            self.log.publish_unseen(batch, self.log.encode(deduplicate(batch_df)))


class TopicCopyJob(StreamJob):
    """Copies a topic's records to a batch log unchanged."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.log = BatchLog(spark, path, RECORDS)

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        self.log.publish(batch, batch_df)


class EnvelopeSplitJob(StreamJob):
    """Splits a multi-table feed of CDC envelopes into one typed changelog per table.

    All other envelopes are logged in ``set_aside``, which also retains the body of rejected envelopes.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.logs = {
            table: BatchLog(spark, f"{path}/{table}", envelopes.change_log_schema(spec))
            for table, spec in envelopes.CAPTURED_TABLES.items()
        }
        self.set_aside = BatchLog(spark, f"{path}/set_aside", schema("seq route body"))

    def live_table(self, table: str) -> ChangingTable:
        """One of the logs as the input of other streaming jobs. Its snapshot rows come as changes."""
        changes = envelopes.flatten_changes(self.logs[table].stream())
        return ChangingTable.without_snapshot(envelopes.CAPTURED_TABLES[table], changes)

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        with cached(envelopes.route_envelopes(deduplicate(batch_df))) as routed:
            outputs = {
                log: envelopes.get_table_changes(routed, table)
                for table, log in self.logs.items()
            }
            outputs[self.set_aside] = routed.filter(~F.col("route").isin(*self.logs))
            run_concurrently(
                self.spark,
                *[
                    partial(log.publish_unseen, batch, df)
                    for log, df in outputs.items()
                ],
            )


class LatestValueJob(StreamJob):
    """Upserts a topic into a table of the latest raw value per non-deleted key. Records with a null key are ignored."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = KeyedTable(spark, path, LATEST_VALUES)

    def prepare(self, records: DataFrame) -> DataFrame:
        return records.selectExpr(
            *LATEST_VALUES.columns, "record_value IS NULL AS is_deleted"
        )

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        self.table.merge(batch, batch_df)
