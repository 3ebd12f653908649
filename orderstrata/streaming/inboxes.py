"""Hands stored changes to a streaming job in the order in which they once arrived."""

from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import functions as F

from orderstrata.functions.times import EPOCH, epoch_micros, timestamp
from orderstrata.operators.changelog import ChangingTable
from orderstrata.operators.unions import union_all
from orderstrata.session import run_concurrently
from orderstrata.sources.logs import BatchLog


class Inboxes:
    """Holds one input log per ``ChangingTable``, keyed by table name."""

    def __init__(self, path: str, **tables: ChangingTable):
        self._tables = tables
        self._spark = next(iter(tables.values())).snapshot.sparkSession
        self.logs = {
            name: BatchLog(
                self._spark, f"{path}/{name}", table.change_versions().schema
            )
            for name, table in tables.items()
        }

    def live_tables(self) -> list[ChangingTable]:
        """Return the tables with their changes replaced by streaming reads of their input logs."""
        return [
            replace(table, changes=self.logs[name].stream())
            for name, table in self._tables.items()
        ]

    def even_cuts(self, num_batches: int) -> list[datetime]:
        """Return the arrival times that split all changes into at most ``num_batches`` batches of similar size."""
        arrivals = union_all(
            *[table.changes.select("arrival_time") for table in self._tables.values()]
        )
        quantiles = [i / num_batches for i in range(num_batches)]
        bounds_micros = F.percentile_approx(epoch_micros("arrival_time"), quantiles)
        return [
            EPOCH + timedelta(microseconds=bound)
            for bound in sorted(set(arrivals.agg(bounds_micros).first()[0] or ()))[1:]
        ]

    def deliver(self, since: datetime | None, until: datetime | None) -> None:
        """Publish the changes with an arrival time in ``[since, until)``. None leaves that end unbounded."""
        in_range = (
            F.lit(True) if since is None else F.col("arrival_time") >= timestamp(since)
        )
        if until is not None:
            in_range &= F.col("arrival_time") < timestamp(until)
        changes_by_log = {
            self.logs[name]: table.changes.filter(in_range)
            for name, table in self._tables.items()
        }
        run_concurrently(
            self._spark,
            *[
                partial(log.publish, log.next_batch(), df)
                for log, df in changes_by_log.items()
            ],
        )
