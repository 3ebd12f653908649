"""End-to-end warehouse pipelines: chains of stages that start and stop together.

A chain runs as a single streaming query. Each micro-batch is written to the first layer, and every downstream stage
reads the same batch number from its upstream layer. Stages never need to discover new input, so the cost of a trigger
does not grow with the number of batches.
"""

from abc import abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from orderstrata.operators.changelog import ChangingTable
from orderstrata.operators.unions import tagged_union
from orderstrata.plans.layer_audit import audit_layers
from orderstrata.schemas import ORDERS, USERS
from orderstrata.session import run_concurrently
from orderstrata.sources import files
from orderstrata.sources.jdbc import JdbcTable
from orderstrata.sources.keyed_table import KeyedTable
from orderstrata.sources.logs import INITIAL_LOAD, BatchLog, RecordLog
from orderstrata.streaming.capture import CaptureJob, TopicCopyJob
from orderstrata.streaming.detail import (
    CLEAN_ORDERS,
    CODE_ORDERS,
    CODE_USERS,
    CapturedDetailJob,
    DetailJob,
)
from orderstrata.streaming.job import SnapshotJob, StreamJob
from orderstrata.streaming.serving import ServingJob
from orderstrata.streaming.summaries import MetricsLogJob, SummaryLogJob
from orderstrata.streaming.wide import CapturedWideLogJob, WideLogJob


def _get_pending_batches(
    is_done: Callable[[int], bool], first_batch: int, last_batch: int
) -> range:
    """Return the batches after the latest completed one, up to and including ``last_batch``."""
    return range(
        next(filter(is_done, range(last_batch, first_batch - 1, -1)), first_batch - 1)
        + 1,
        last_batch + 1,
    )


@dataclass(frozen=True)
class Stage:
    """A pipeline stage: a job, its input logs, and the log it writes last, which marks a batch as complete."""

    job: StreamJob
    inputs: tuple[BatchLog, ...]
    log: BatchLog

    def catch_up(self, first_batch: int, last_batch: int) -> None:
        """Process the stage's pending batches from ``first_batch`` through ``last_batch``."""
        for batch in _get_pending_batches(self.log.has, first_batch, last_batch):
            self.job.apply(
                self.job.prepare(*[log.read_batch(batch) for log in self.inputs]), batch
            )


class Chain(StreamJob):
    """A pipeline of stages under one ``root`` folder that consumes an order stream and a user stream.

    A chain resumes the latest run in that folder. With ``fresh``, it stops that run and starts a new one in a sibling
    folder. If the chain is already running in this session, the active query is reused.

    While ``paused`` names a stage, that stage and all downstream stages are skipped; they catch up on the first batch
    after unpausing. ``mirror`` is called with the name and new records of each JSON layer, at least once per batch.
    """

    first_batch = INITIAL_LOAD + 1

    def __init__(
        self, spark: SparkSession, root: str, as_of: datetime | None, fresh: bool
    ):
        run_ids = [
            int(name.removeprefix("run-"))
            for name in files.names_in(spark, root, "run-*")
        ]
        super().__init__(spark, f"{root}/run-{max(run_ids, default=1)}", as_of)
        if fresh and run_ids:
            self.stop()
            super().__init__(spark, f"{root}/run-{max(run_ids) + 1}", as_of)
        self.paused: str | None = None
        self.mirror: Callable[[str, DataFrame], None] | None = None

    @abstractmethod
    def intakes(self) -> Mapping[str, CaptureJob | DetailJob | TopicCopyJob]:
        """Return the ingestion jobs for orders and users, keyed by layer name."""

    @abstractmethod
    def stages(self) -> Mapping[str, Stage]:
        """Return the downstream stages in dependency order, keyed by layer name."""

    def layers(self) -> Mapping[str, BatchLog]:
        return {
            name: step.log for name, step in {**self.intakes(), **self.stages()}.items()
        }

    def prepare(self, orders: DataFrame, users: DataFrame) -> DataFrame:
        job_inputs = zip(self.intakes().items(), (orders, users), strict=True)
        return tagged_union(**{name: job.prepare(df) for (name, job), df in job_inputs})

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        feeds = {
            job: batch_df.filter(f"feed = '{name}'").drop("feed")
            for name, job in self.intakes().items()
        }
        run_concurrently(
            self.spark,
            *[partial(job.apply, feed, batch) for job, feed in feeds.items()],
        )
        for name, stage in self.stages().items():
            if name == self.paused:
                return
            stage.catch_up(self.first_batch, batch)
        if self.mirror:
            self._mirror_through(batch)

    def run(self, *inputs: DataFrame | ChangingTable) -> Self:
        """Process all available input through every stage, then verify that every layer was written."""
        super().run(*inputs)
        self.verify()
        return self

    def verify(self) -> None:
        missing_layers = [
            name for name, log in self.layers().items() if not log.has(self.first_batch)
        ]
        if missing_layers:
            raise RuntimeError(
                f"These layers of {self.path} were not written: {', '.join(missing_layers)}"
            )

    def _mirror_through(self, last_batch: int) -> None:
        def marker_path(batch: int) -> str:
            return f"{self.path}/mirrored/{batch}"

        for batch in _get_pending_batches(
            lambda b: files.exists(self.spark, marker_path(b)),
            self.first_batch,
            last_batch,
        ):
            for name, log in self.layers().items():
                if isinstance(log, RecordLog):
                    self.mirror(name, log.read_batch(batch))
            files.create_marker(self.spark, marker_path(batch))


class ServingChain(Chain, SnapshotJob):
    """Captures, cleans and joins two CDC tables and writes the result to the serving table.

    Stages downstream of capture treat their input logs as append-only. If an order is deleted or its amount drops
    to zero, its last valid version therefore remains in the serving table.
    """

    first_batch = INITIAL_LOAD

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        as_of: datetime | None = None,
        fresh: bool = False,
        database: JdbcTable | None = None,
    ):
        super().__init__(spark, root, as_of, fresh)
        self.raw_orders = CaptureJob(spark, f"{self.path}/ods_orders", ORDERS)
        self.raw_users = CaptureJob(spark, f"{self.path}/ods_users", USERS)
        self.detail = CapturedDetailJob(
            spark, f"{self.path}/dwd_orders", CLEAN_ORDERS, as_of
        )
        self.wide = CapturedWideLogJob(spark, f"{self.path}/wide_orders", as_of)
        self.serving = ServingJob(spark, f"{self.path}/serving_orders", as_of, database)

    def intakes(self) -> Mapping[str, CaptureJob]:
        return {"ods_orders": self.raw_orders, "ods_users": self.raw_users}

    def stages(self) -> Mapping[str, Stage]:
        return {
            "dwd_orders": Stage(self.detail, (self.raw_orders.log,), self.detail.log),
            "wide_orders": Stage(
                self.wide, (self.detail.log, self.raw_users.log), self.wide.log
            ),
            "serving_orders": Stage(
                self.serving, (self.wide.log,), self.serving.versions.log
            ),
        }

    def served(self) -> DataFrame:
        """Read the serving table. The chain must have run first."""
        self.verify()
        return self.serving.read()

    def stopped_table(self) -> KeyedTable:
        """Return the serving table for batch writes. The chain must be stopped."""
        self.verify()
        if self.running():
            raise ValueError(
                f"Stop the chain in {self.path} before writing to its table"
            )
        return self.serving.table

    def audit(self) -> DataFrame:
        """Run ``audit_layers`` on the stored layers. A version counts as served only if its order is in the serving table."""
        served_versions = self.serving.versions.read().join(
            self.served(), "order_id", "left_semi"
        )
        logs = self.raw_users.log, self.detail.log, self.wide.log
        return audit_layers(
            self.raw_orders.log.history(),
            *[log.values() for log in logs],
            served_versions,
        )


class TopicServingChain(Chain):
    """Cleans and joins two raw topics into the serving table. Rows that violate its constraints are quarantined."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        as_of: datetime | None = None,
        fresh: bool = False,
        database: JdbcTable | None = None,
    ):
        super().__init__(spark, root, as_of, fresh)
        self.detail = DetailJob(spark, f"{self.path}/dwd_orders", CLEAN_ORDERS, as_of)
        self.raw_users = TopicCopyJob(spark, f"{self.path}/ods_users")
        self.wide = WideLogJob(spark, f"{self.path}/wide_orders", as_of)
        self.serving = ServingJob(
            spark, f"{self.path}/serving_orders", as_of, database, checked=True
        )

    def intakes(self) -> Mapping[str, DetailJob | TopicCopyJob]:
        return {"dwd_orders": self.detail, "ods_users": self.raw_users}

    def stages(self) -> Mapping[str, Stage]:
        return {
            "wide_orders": Stage(
                self.wide, (self.detail.log, self.raw_users.log), self.wide.log
            ),
            "serving_orders": Stage(
                self.serving, (self.wide.log,), self.serving.versions.log
            ),
        }


class SummaryChain(Chain):
    """Builds the detail (DWD) and summary (DWS) layers from two raw topics, storing each as a JSON log."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        as_of: datetime | None = None,
        fresh: bool = False,
    ):
        super().__init__(spark, root, as_of, fresh)
        self.orders = DetailJob(spark, f"{self.path}/dwd_orders", CODE_ORDERS, as_of)
        self.users = DetailJob(spark, f"{self.path}/dwd_users", CODE_USERS, as_of)
        self.summary = SummaryLogJob(spark, f"{self.path}/dws_summary", as_of)

    def intakes(self) -> Mapping[str, DetailJob]:
        return {"dwd_orders": self.orders, "dwd_users": self.users}

    def stages(self) -> Mapping[str, Stage]:
        return {
            "dws_summary": Stage(
                self.summary, (self.orders.log, self.users.log), self.summary.log
            )
        }


class MetricsChain(SummaryChain):
    """The full layered pipeline: extends ``SummaryChain`` with the metrics (ADS) layer."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        as_of: datetime | None = None,
        fresh: bool = False,
    ):
        super().__init__(spark, root, as_of, fresh)
        self.metrics = MetricsLogJob(spark, f"{self.path}/ads_metrics", as_of)

    def stages(self) -> Mapping[str, Stage]:
        return {
            **super().stages(),
            "ads_metrics": Stage(self.metrics, (self.summary.log,), self.metrics.log),
        }
