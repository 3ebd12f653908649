"""Apply back-office writes to a stored copy of the order table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstrata.operators.unions import union_all
from orderstrata.plans.order_writes import (
    ACCEPTED,
    validate_inserts,
    validate_updates,
    apply_insert_defaults,
    apply_order_updates,
)
from orderstrata.schemas import ORDERS, schema
from orderstrata.session import cached
from orderstrata.sources.keyed_table import KeyedTable
from orderstrata.sources.logs import INITIAL_LOAD, BatchLog

_ORDER_STATE_SPEC = ORDERS.plus("applied_writes")
_WRITE_RESULT_COLUMNS = "write_id kind write_time order_id verdict payload"


class OrderWriteProcessor:
    """Validates and applies order writes, recording a verdict for each. Already processed writes are skipped.

    Each batch's verdicts and resulting rows are committed atomically to a write-ahead journal and then applied to
    the table. If a job fails partway through, the next job recovers by replaying the journal.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, _ORDER_STATE_SPEC)
        journal_schema = schema(
            f"{_WRITE_RESULT_COLUMNS} result", result=_ORDER_STATE_SPEC.schema
        )
        self._journal = BatchLog(spark, f"{path}/journal", journal_schema)

    def load(self, orders: DataFrame) -> None:
        self.table.write(INITIAL_LOAD, orders.withColumn("applied_writes", F.lit(0)))

    def insert(self, writes: DataFrame) -> None:
        """Apply unprocessed inserts in ``writes`` that satisfy the key, not-null and length constraints."""
        self._follow_journal()
        with cached(apply_insert_defaults(self._unjudged(writes))) as inserts:
            validated = validate_inserts(inserts, self.table.read())
            self._store(
                validated,
                validated.filter(F.col("verdict") == ACCEPTED).withColumn(
                    "applied_writes", F.lit(0)
                ),
            )

    def update(self, writes: DataFrame) -> None:
        """Apply unprocessed updates in ``writes`` that match an existing order and satisfy its constraints."""
        self._follow_journal()
        orders = self.table.read()
        with cached(validate_updates(self._unjudged(writes), orders)) as validated:
            self._store(validated, apply_order_updates(orders, validated))

    def verdicts(self) -> DataFrame:
        return (
            self._journal.read()
            .filter("write_id IS NOT NULL")
            .select(*_WRITE_RESULT_COLUMNS.split())
        )

    def refused(self) -> DataFrame:
        """Return rejected writes with their rejection reasons and payloads."""
        return self.verdicts().filter(F.col("verdict") != ACCEPTED)

    def _unjudged(self, writes: DataFrame) -> DataFrame:
        return writes.join(self.verdicts(), "write_id", "left_anti")

    def _store(self, validated: DataFrame, upserts: DataFrame) -> None:
        verdicts = validated.withColumn(
            "payload", F.when(F.col("verdict") != ACCEPTED, F.col("payload"))
        )
        results = upserts.select(F.struct(*_ORDER_STATE_SPEC.columns).alias("result"))
        entries = union_all(verdicts.select(*_WRITE_RESULT_COLUMNS.split()), results)
        self._journal.publish(self._journal.next_batch(), entries)
        self._follow_journal()

    def _follow_journal(self) -> None:
        for batch_id in range(self.table.last_batch() + 1, self._journal.next_batch()):
            self.table.write(
                batch_id,
                self._journal.read([batch_id])
                .filter("write_id IS NULL")
                .select("result.*"),
            )
