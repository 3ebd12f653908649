"""Table catch-up, compaction, backfill and repair. An interrupted job leaves the previous state readable."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstrata.functions.rules import is_valid_order
from orderstrata.functions.times import in_date_range, timestamp
from orderstrata.operators.changelog import get_arrival_dates, compact, is_delete
from orderstrata.plans.lake import to_lake_orders, is_raw
from orderstrata.plans.serving import compute_corrections
from orderstrata.sources.keyed_table import KeyedTable
from orderstrata.sources.logs import BatchLog

ORDER_LOG_RETENTION = timedelta(days=7)
USER_LOG_RETENTION = timedelta(days=30)


def catch_up(table: KeyedTable, changes: DataFrame) -> None:
    """Merge changes into a table in daily batches by ``arrival_time``, oldest first.

    Each batch is committed separately. Days whose changes are all already applied or superseded are skipped.
    """
    for arrival_date in get_arrival_dates(table.unapplied(changes, table.last_batch())):
        daily_changes = changes.filter(
            in_date_range("arrival_time", arrival_date, arrival_date)
        )
        table.merge(
            table.log.next_batch(), daily_changes.withColumn("is_deleted", is_delete())
        )


def compact_log(
    batch_log: BatchLog,
    changes: DataFrame,
    keys: Sequence[str],
    retention: timedelta,
    as_of: datetime,
) -> DataFrame:
    """Merge ``changes`` into a stored changelog and compact it, keeping full history only within ``retention``.

    Each batch in ``batch_log`` is a full copy of the changelog, and readers use the latest. Changes that are already
    stored can safely be redelivered. Returns the compacted log, where ``is_baseline`` flags the changes that replace
    their key's history before the cutoff.
    """
    cutoff = as_of - retention
    batch_log.publish(
        batch_log.next_batch(),
        compact(batch_log.read_last().unionByName(changes), keys, cutoff),
    )
    return batch_log.read_last().withColumn(
        "is_baseline", F.col("change_time") < timestamp(cutoff)
    )


def promote_raw_orders(table: KeyedTable, as_of: datetime | None = None) -> None:
    """Promote valid raw rows in the lake's order table to the detail layer. Only promoted rows are written."""
    table.write(
        table.log.next_batch(),
        to_lake_orders(table.read().filter(is_raw() & is_valid_order()), as_of),
    )


def repair_serving(
    table: KeyedTable,
    orders: DataFrame,
    users: DataFrame,
    as_of: datetime | None = None,
) -> None:
    """Insert missing orders, update stale ones and delete extra ones. Correct rows keep their audit timestamps."""
    table.write(
        table.log.next_batch(), compute_corrections(orders, users, table.read(), as_of)
    )
