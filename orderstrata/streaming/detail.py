"""Detail layer (DWD) jobs that transform raw JSON records into cleaned records."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderstrata import schemas
from orderstrata.functions.json_records import decode
from orderstrata.operators.changelog import deduplicate
from orderstrata.plans.detail import clean_orders, coded_orders, coded_users
from orderstrata.session import cached, run_concurrently
from orderstrata.sources.logs import BatchLog, RecordLog, decode_trusted_records
from orderstrata.streaming.job import StreamJob


@dataclass(frozen=True)
class DetailStep:
    source: schemas.TableSpec
    transform: Callable[[DataFrame, datetime | None], DataFrame]
    target: schemas.TableSpec


CLEAN_ORDERS = DetailStep(schemas.ORDERS, clean_orders, schemas.CLEAN_ORDERS)
CODE_ORDERS = DetailStep(schemas.ORDERS, coded_orders, schemas.CODED_ORDERS)
CODE_USERS = DetailStep(schemas.USERS, coded_users, schemas.CODED_USERS)


def ingest_untrusted_records(
    records: DataFrame,
    value_schema: StructType,
    write_valid: Callable[[DataFrame], None],
    rejects: BatchLog,
    batch: int,
) -> None:
    """Ingest a batch of untrusted records as appends, dropping duplicates and tombstones.

    Parsed rows are passed to ``write_valid`` with their ``seq``. Malformed records are written to ``rejects`` unchanged.
    """
    deduplicated_df = deduplicate(records.filter("record_value IS NOT NULL"))
    parsed_df = decode(deduplicated_df, "record_value", value_schema).selectExpr(
        "seq",
        "row IS NOT NULL AS readable",
        "row.*",
        "IF(row IS NULL, record_key, NULL) AS record_key",
        "IF(row IS NULL, record_value, NULL) AS record_value",
    )
    with cached(parsed_df):
        run_concurrently(
            records.sparkSession,
            lambda: write_valid(
                parsed_df.filter("readable").select("seq", *value_schema.fieldNames())
            ),
            lambda: rejects.publish_unseen(batch, parsed_df.filter("NOT readable")),
        )


class DetailJob(StreamJob):
    """Applies a step exactly once to each parseable record of a raw topic. Malformed records go to ``rejects``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        step: DetailStep,
        as_of: datetime | None = None,
    ):
        super().__init__(spark, path, as_of)
        self.step = step
        self.log = RecordLog(spark, path, step.target)
        self.rejects = BatchLog(spark, f"{path}/rejects", schemas.RECORDS)

    def prepare(self, records: DataFrame) -> DataFrame:
        return records.to(schemas.RECORDS)

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        def write_valid(parsed_df: DataFrame) -> None:
            self.log.publish_unseen(batch, self._detail_records(parsed_df))

        ingest_untrusted_records(
            batch_df, self.step.source.schema, write_valid, self.rejects, batch
        )

    def _detail_records(self, parsed_df: DataFrame) -> DataFrame:
        return self.log.encode(self.step.transform(parsed_df, self.as_of))


class CapturedDetailJob(DetailJob):
    """Processes a ``CaptureJob`` log without a shuffle, since it has no duplicate or malformed records."""

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        self.log.publish(
            batch,
            self._detail_records(
                decode_trusted_records(batch_df, self.step.source.schema)
            ),
        )
