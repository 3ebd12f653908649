"""Export results for downstream consumers."""

from pyspark.sql import DataFrame

from orderstrata.operators.ranking import sort_with_row_number
from orderstrata.sources.logs import BatchLog


def write_versioned_batch(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new batch directory under ``path``, keeping earlier versions, and read it back."""
    batch_log = BatchLog(df.sparkSession, path, df.schema)
    batch_log.publish(batch_log.next_batch(), df)
    return batch_log.read_last()


def export_sorted(df: DataFrame, order_by: str, path: str) -> DataFrame:
    """Write ``df`` with a ``position`` row number, sorted by ``order_by`` within and across files."""
    return write_versioned_batch(sort_with_row_number(df, order_by, "position"), path)
