"""Append-only logs, stored as one Parquet folder per numbered batch.

Batches are published atomically and are immutable. Publishing an existing batch number is a no-op, which makes
micro-batch replays idempotent. Each log supports a single writer.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderstrata.functions.json_records import from_json_record, to_json_record
from orderstrata.operators.changelog import get_dedup_keys, latest_by_key
from orderstrata.operators.joins import null_safe_join
from orderstrata.schemas import RECORDS, TableSpec, schema
from orderstrata.sources import files

INITIAL_LOAD = 0
CHECKPOINT_FOLDER = "checkpoint"
# A writer caches the maximum seq for up to this many batch ranges. The oldest ranges are merged to stay within the limit.
REMEMBERED_RUNS = 256


def find_last_consecutive(exists: Callable[[int], bool]) -> int:
    """Return the last existing number in the sequence 1, 2, 3 ..., or 0. Uses exponential search to avoid a listing."""
    last, step = INITIAL_LOAD, 1
    while exists(last + step):
        last, step = last + step, 2 * step
    while step := step // 2:
        last += step if exists(last + step) else 0
    return last


class BatchLog:
    """An append-only log with a fixed schema. Each row is stored with its ``batch`` number."""

    _folder_prefix = ""

    def __init__(self, spark: SparkSession, path: str, columns: StructType):
        self.spark = spark
        self.path = path
        self.schema = StructType([*columns, *schema("batch")])
        # Consecutive micro-batch ranges, each with an upper bound on its seq values.
        self._highest_seq: list[tuple[range, int]] = []

    def folder(self, batch: int, kind: str = "batch") -> str:
        return f"{self.path}/{self._folder_prefix}{kind}-{batch:010d}"

    def batches(self) -> list[int]:
        names = files.names_in(self.spark, self.path, f"{self._folder_prefix}batch-*")
        return [int(name.rpartition("-")[2]) for name in names]

    def has(self, batch: int) -> bool:
        return files.exists(self.spark, self.folder(batch))

    def last_batch(self) -> int:
        return max(self.batches(), default=INITIAL_LOAD)

    def next_batch(self) -> int:
        """Return a batch job's next batch number. Raises if a stream owns the log, as it would then skip a micro-batch."""
        if files.exists(self.spark, f"{self.path}/{CHECKPOINT_FOLDER}"):
            raise ValueError(
                f"{self.path} is written by a streaming job and cannot have a second writer"
            )
        return self.last_batch() + 1

    def publish(self, batch: int, rows: DataFrame) -> None:
        """Write ``rows`` as a batch with the log's schema. Extra columns are dropped; missing columns raise an error."""
        self.store(
            rows.selectExpr(*self.schema.fieldNames()[:-1], f"{batch} AS batch"),
            self.folder(batch),
        )

    def store(self, rows: DataFrame, folder: str) -> None:
        files.publish(rows.to(self.schema), folder)

    def scan(self, folders: Sequence[str]) -> DataFrame:
        return files.read_parquet(self.spark, folders, self.schema)

    def publish_unseen(self, batch: int, rows: DataFrame) -> None:
        """Deduplicate ``rows`` against all earlier micro-batches, regardless of age, and publish the result.

        Only the deduplication keys are read from the log, and only from files that overlap this batch's ``seq`` range.
        Empty micro-batches after the first do not create a folder.
        """
        if batch > INITIAL_LOAD + 1:
            min_seq, max_seq = rows.agg(F.min("seq"), F.max("seq")).first()
            if min_seq is None:
                return
            if overlapping_batches := self._batches_reaching(min_seq, batch):
                existing_rows = self.read(overlapping_batches).filter(
                    F.col("seq").between(min_seq, max_seq)
                )
                rows = null_safe_join(
                    rows, existing_rows, get_dedup_keys(existing_rows), "left_anti"
                )
            self._remember(range(batch, batch + 1), max_seq)
        self.publish(batch, rows)

    def _batches_reaching(self, seq: int, before: int) -> list[int]:
        """Return the earlier micro-batches that may contain ``seq`` or higher. The result is empty for an in-order feed."""
        uncached_batches = range(
            self._highest_seq[-1][0].stop if self._highest_seq else INITIAL_LOAD + 1,
            before,
        )
        if uncached_batches:
            max_seq = (
                self.read(filter(self.has, uncached_batches))
                .filter(F.col("seq") >= seq)
                .agg(F.max("seq"))
                .first()[0]
            )
            self._remember(uncached_batches, seq - 1 if max_seq is None else max_seq)
        candidates = {
            batch
            for batches, bound in self._highest_seq
            if bound >= seq
            for batch in batches
            if batch < before
        }
        return sorted(filter(self.has, candidates))

    def _remember(self, batches: range, max_seq: int) -> None:
        self._highest_seq.append((batches, max_seq))
        if len(self._highest_seq) > REMEMBERED_RUNS:
            (first_range, first_max), (second_range, second_max) = self._highest_seq[:2]
            self._highest_seq[:2] = [
                (
                    range(first_range.start, second_range.stop),
                    max(first_max, second_max),
                )
            ]

    def read(self, batches: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, or all currently published batches by default."""
        batch_numbers = self.batches() if batches is None else batches
        return self.scan([self.folder(batch) for batch in batch_numbers])

    def read_batch(self, batch: int) -> DataFrame:
        """Read one batch, or return an empty DataFrame if it was not published."""
        return self.read([batch] if self.has(batch) else [])

    def read_last(self) -> DataFrame:
        """Read the latest batch. Intended for logs in which each batch is a full snapshot."""
        return self.read(self.batches()[-1:]).drop("batch")

    def stream(self) -> DataFrame:
        """Stream the log from the beginning. Spark lists all batch folders on every trigger."""
        return files.stream_parquet(self.spark, f"{self.path}/batch-*", self.schema)


def decode_trusted_records(records: DataFrame, columns: StructType) -> DataFrame:
    """Decode ``RecordLog`` records as append-only input: each non-null value becomes a row with its ``seq``."""
    return records.filter("record_value IS NOT NULL").select(
        "seq", from_json_record("record_value", columns)
    )


class RecordLog(BatchLog):
    """A keyed JSON log. The record with the highest ``seq`` per ``record_key`` is current; a null value is a tombstone."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        super().__init__(spark, path, RECORDS)
        self.spec = spec

    def encode(self, rows: DataFrame) -> DataFrame:
        """Encode rows with a ``seq`` column as JSON records. Rows marked ``is_deleted`` become tombstones."""
        value = to_json_record(self.spec.columns)
        if "is_deleted" in rows.columns:
            value = F.when(~F.col("is_deleted"), value)
        return rows.select(
            "seq",
            to_json_record(self.spec.key).alias("record_key"),
            value.alias("record_value"),
        )

    def publish_results(self, batch: int, rows: DataFrame) -> None:
        """Publish computed rows, using the batch number as their ``seq``. Keys must be unique."""
        self.publish(batch, self.encode(rows.withColumn("seq", F.lit(batch))))

    def history(self) -> DataFrame:
        """Read and decode all records. Tombstones have only their key columns populated."""
        columns = from_json_record(
            F.coalesce("record_value", "record_key"), self.spec.schema
        )
        return self.read().select(
            "seq", "record_key", F.isnull("record_value").alias("is_tombstone"), columns
        )

    def values(self) -> DataFrame:
        """Read and decode all records except tombstones."""
        return decode_trusted_records(self.read(), self.spec.schema)

    def latest(self) -> DataFrame:
        """Return the current table state: the latest record per key, excluding deleted keys."""
        current_records = latest_by_key(self.read(), ["record_key"]).filter(
            "record_value IS NOT NULL"
        )
        return current_records.select(
            from_json_record("record_value", self.spec.schema)
        )
