"""What all streaming jobs share.

A job owns one folder, which holds its output, its state and its checkpoint. Spark replays an unfinished
micro-batch with the same number and the same rows, and every store ignores a number that it already holds, so a job
can be stopped at any point and started again without losing or repeating a record.

No job has a watermark: a change counts however late it is.
"""

from abc import ABC, abstractmethod
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderstrata.operators.changelog import ChangingTable
from orderstrata.operators.unions import union_all
from orderstrata.sources import files
from orderstrata.sources.logs import CHECKPOINT_FOLDER, INITIAL_LOAD


class StreamJob(ABC):
    """Base class for jobs over one or more streams. ``as_of`` fixes the processing time written to rows."""

    def __init__(self, spark: SparkSession, path: str, as_of: datetime | None = None):
        self.spark = spark
        self.path = path
        self.as_of = as_of
        self.checkpoint = f"{path}/{CHECKPOINT_FOLDER}"

    def prepare(self, *inputs: DataFrame) -> DataFrame:
        """Apply the transformations that Spark plans together with the scan, which enables column pruning."""
        (df,) = inputs
        return df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: int) -> None:
        """Write one batch of prepared rows."""

    def running(self) -> StreamingQuery | None:
        return next(
            (query for query in self.spark.streams.active if query.name == self.path),
            None,
        )

    def stop(self) -> None:
        if query := self.running():
            query.stop()

    def start(self, *inputs: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the job unless it is already running.

        With an ``interval`` such as ``"1 second"``, the query keeps polling for new input. Without one, it processes
        all available input and stops.
        """
        if query := self.running():
            return query
        return (
            self.prepare(*inputs)
            .writeStream.queryName(self.path)
            .outputMode("update")
            .option("checkpointLocation", self.checkpoint)
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .foreachBatch(self._apply_micro_batch)
            .start()
        )

    def _apply_micro_batch(self, batch_df: DataFrame, micro_batch_id: int) -> None:
        # The stream runs in its own session. Let AQE coalesce the partitions of cached plans in that session,
        # so that a small batch is not written as hundreds of tiny files.
        batch_df.sparkSession.conf.set(
            "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"
        )
        self.apply(batch_df, INITIAL_LOAD + 1 + micro_batch_id)

    def run(self, *inputs: DataFrame | ChangingTable) -> Self:
        """Process all available input, blocking until done."""
        if query := self.running():
            query.processAllAvailable()
        else:
            self.start(*inputs).awaitTermination()
        return self


class SnapshotJob(StreamJob):
    """Base class for jobs that load table snapshots once as the initial batch, then consume their change streams."""

    def start(
        self, *inputs: ChangingTable, interval: str | None = None
    ) -> StreamingQuery:
        if query := self.running():
            return query
        if files.exists(self.spark, self.checkpoint):
            self.resume()
        else:
            self.load(*inputs)
        return super().start(
            *[table.change_versions() for table in inputs], interval=interval
        )

    def load(self, *inputs: ChangingTable) -> None:
        self.apply(
            self.prepare(*[table.snapshot_versions() for table in inputs]), INITIAL_LOAD
        )

    def resume(self) -> None:
        """Restore the job's session state when restarting from a checkpoint."""


def with_heartbeat(stream: DataFrame) -> DataFrame:
    """Force a micro-batch on every trigger without adding rows, so time-based logic runs even with no new input."""
    heartbeat_df = (
        stream.sparkSession.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return union_all(stream, heartbeat_df.filter("value < 0").select())
